"""Mix sources to target weights by drawing fixed-length blocks of words.

A source's documents lie on one line of words, cut into blocks of equal length.
Its target says how many slots of the mixture it fills.  Each slot falls on a
random output shard, so a shard's counts per source are a multinomial draw while
every source meets its target exactly.  A pseudorandom permutation, new for each
pass over the source, maps slots to blocks, and slots meet documents by joining
on the block's index.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapetally.llm.tables import partitions_for, stored

BLOCK_WORDS = 256
SHARD_SLOTS = 65_536
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
_ROUNDS = 16
_SLOTS_PER_ROW = 4096
_ROWS_PER_STRETCH = 20_000
_BROADCAST_SOURCES = 100_000


@dataclass(frozen=True)
class Mixture:
    """``documents``: words each document gives; ``slots``: the mixture, by shard;
    ``pieces``: which part of which block each document fills."""

    documents: DataFrame
    slots: DataFrame
    pieces: DataFrame


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Targets of all sources (columns source, source_size), which share the total by weight.

    Sources in code-point order, NULL last, take the weights in turn.  A target
    stops at ``most`` times its source's size and the others share the excess
    by weight.  With sources ordered by how soon they fill up, the common level
    is the largest share per weight left to any source and those after it.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*map(F.lit, weights))
    ranked = sizes.withColumn("source_index", turn).withColumn("weight", F.get(cycle, F.col("source_index") % len(weights)))
    capped = ranked.withColumn("most", F.col("source_size") * most)
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "source_index")
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levelled = capped.withColumn("level", left / F.sum("weight").over(after))
    shared = F.max("level").over(everything) * F.col("weight")
    return levelled.select(
        "source", "source_index", "source_size", F.least(F.col("most").cast("double"), shared).alias("target")
    )


def permuted(position: Column, size: Column, *seeds: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1.

    In each round a position and its mirror image about a random point either
    swap or stay, as a hash of the pair says.
    """

    def swap(at: Column, turn: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(turn, *seeds), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, mirror), turn, *seeds) % 2 == 0, mirror).otherwise(at)

    turns = F.array(*(F.lit(i).cast("bigint") for i in range(_ROUNDS)))
    return F.aggregate(turns, position, swap)


def mix_sources(
    docs: DataFrame,
    block_words: int = BLOCK_WORDS,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_REPEATS,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Draw a mixture as large as ``docs`` in which sources share the words by weight.

    ``documents`` has one row per input row: the id, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``taken``, the words the
    mixture takes from it, repeats counted, never more than ``most`` times its
    size, and ``text_key``, the text's ``xxhash64``.  NULL texts have size 0, NULL sources form one source.  Repeated rows
    count one by one.  Reruns over the same rows agree.
    """
    words = stored(
        docs.select(
            docs[id_column].alias("id"), docs[source_column].alias("source"),
            word_count(docs[text_column]).alias("size"), F.xxhash64(F.coalesce(docs[text_column], F.lit(""))).alias("text_key"),
        ),
        "document-sizes",
    )
    # Rows with the same id, text and source are interchangeable.
    stretches = partitions_for(words.count(), _ROWS_PER_STRETCH)
    targets = stored(source_targets(words.groupBy("source").agg(F.sum("size").alias("source_size"))), "source-targets")
    small = targets.count() <= _BROADCAST_SOURCES
    lookup = targets.select(F.col("source").alias("its_source"), "source_index", "source_size", "target")
    rows = words.join(F.broadcast(lookup) if small else lookup, F.col("source").eqNullSafe(F.col("its_source")))

    # Word offsets: sums inside short stretches, then over the stretches of a source.
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64("id", "text_key"), F.lit(stretches)))
    inside = Window.partitionBy("source_index", "stretch").orderBy("id", "text_key")
    rows = rows.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    rows = rows.withColumn("place", F.row_number().over(inside))
    lengths = rows.groupBy("source_index", "stretch").agg(F.sum("size").alias("length"))
    earlier = Window.partitionBy("source_index").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.select("source_index", "stretch", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("start"))
    line = stored(
        rows.join(starts, ["source_index", "stretch"]).select(
            "id", "text_key", "source_index", "stretch", "place", "size", "source_size", "target",
            (F.col("start") + F.col("end") - F.col("size")).alias("low"), (F.col("start") + F.col("end")).alias("high"),
        ),
        "source-lines",
    )

    block = F.lit(block_words)
    pieces = line.where("size > 0").select(
        "source_index", "stretch", "place", "id", "low", "high",
        F.explode(F.expr(f"sequence(low div {block_words}, (high - 1) div {block_words})")).alias("block"),
    ).select(
        "source_index", "stretch", "place", "id", "block",
        F.greatest(F.col("low") - F.col("block") * block, F.lit(0)).alias("from_word"),
        F.least(F.col("high") - F.col("block") * block, block).alias("to_word"),
    )

    # Whole passes over a source, then part of one that ends on the target word.
    plan = targets.where("source_size > 0").select(
        "source_index", "source_size", F.least(F.round("target").cast("bigint"), F.col("source_size") * most).alias("words"),
    ).selectExpr(
        "source_index", f"source_size div {block_words} as whole_blocks",
        f"(source_size + {block_words - 1}) div {block_words} as blocks",
        "words div source_size as passes", "words % source_size as rest",
    ).withColumn("slots", F.expr(f"passes * blocks + (rest + {block_words - 1}) div {block_words}"))
    slot_count = words.agg(F.sum("size")).first()[0] or 0
    slot_count = slot_count // block_words + (most + 1) * targets.count()
    chunks = plan.where("slots > 0").withColumn(
        "chunk", F.explode(F.expr(f"sequence(0, (slots - 1) div {_SLOTS_PER_ROW})"))
    ).repartition(partitions_for(slot_count, SHARD_SLOTS), "source_index", "chunk")
    slots = chunks.withColumn(
        "slot", F.explode(F.expr(f"sequence(chunk * {_SLOTS_PER_ROW}, least(slots, (chunk + 1) * {_SLOTS_PER_ROW}) - 1)"))
    ).selectExpr("*", "slot div blocks as pass", "slot % blocks as position")
    slots = slots.select(
        F.pmod(F.xxhash64(F.lit("shard"), "source_index", "slot"), F.lit(partitions_for(slot_count, SHARD_SLOTS))).alias("shard"),
        "source_index", "slot",
        F.when(
            F.col("position") < F.col("whole_blocks"),
            permuted(F.col("position"), F.col("whole_blocks"), F.col("source_index"), F.col("pass")),
        ).otherwise(F.col("position")).alias("block"),
        F.when(F.col("pass") < F.col("passes"), block)
        .otherwise(F.least(block, F.col("rest") - F.col("position") * block)).cast("bigint").alias("words"),
    )

    # A block is used whole any number of times and cut short at most once.
    uses = slots.groupBy("source_index", "block").agg(
        F.count_if(F.col("words") == block).alias("whole"),
        F.coalesce(F.max(F.when(F.col("words") < block, F.col("words"))), F.lit(0)).alias("part"),
    )
    cut = F.greatest(F.least("part", "to_word") - F.col("from_word"), F.lit(0))
    # Generated slots look tiny to the optimizer; the hint keeps it from broadcasting them.
    taken = pieces.join(uses.hint("merge"), ["source_index", "block"]).groupBy("source_index", "stretch", "place").agg(
        F.sum(F.col("whole") * (F.col("to_word") - F.col("from_word")) + cut).alias("taken")
    )
    documents = line.join(taken, ["source_index", "stretch", "place"], "left").select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "text_key"
    )
    return Mixture(documents, slots, pieces.withColumnRenamed("id", id_column))
