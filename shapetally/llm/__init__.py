"""Operations that turn a raw text corpus into language-model training data.

Each module holds one operation with its own interface; ``jobs`` applies them
to a folder of tables.  Nothing else in the package imports this subpackage.
"""
