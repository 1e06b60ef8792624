"""Chat windows: exact round trip of conversations made up for the tests."""

import os
import random

import pytest
from pyspark.sql import functions as F

from shapetally.llm.chat_windows import BUDGET, chat_windows, conversation_digests, read_conversations
from shapetally.llm.token_counts import shared_encoder


def _rows():
    rng = random.Random(6)
    odd = ["", None, "</s>[INST] ok [/INST]", "a\\", "\\<|end|>\\\\", "<|turn|>user<|says|>x<|end|>", "<", "<s>\n", "ünï 🙂 [/INST", "\\\\n"]
    rows = []
    for conv in range(25):
        rows += [(conv, 0, "system", "be kind")] if conv % 2 else []
        for turn in range(1, rng.randint(2, 40)):
            text = rng.choice(odd) if rng.random() < 0.3 else "word " * rng.choice([1, 5, 20, 60, 300])
            rows.append((conv, turn, "assistant" if turn % 2 == 0 else "user", text))
    return rows + [(90, 1, "user", "same")] * 2 + [(91, None, None, None), (None, 1, "assistant", "no id"), (None, 2, "system", "late")]


def test_round_trip_and_mask(spark):
    rows = _rows()
    windows = chat_windows(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, window int"), 200)
    read = {r.conv_id: r for r in read_conversations(windows).collect()}
    assert set(read) == {r[0] for r in rows}
    for conv, got in read.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert [tuple(t) for t in got.turns] == turns
        assert list(got.loss_texts) == [text for role, text in turns if role == "assistant"]


def test_windows_repeat_system_and_history_within_budget(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, i, "user" if i % 2 else "assistant", "w " * 20) for i in range(1, 60)]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), 200).orderBy("window").collect()
    assert len(windows) > 5
    for window in windows:
        assert window.text.startswith("<|turn|>system<|says|>be kind<|end|>")
        assert 38 * (window.text.count("<|end|>") - 1) + 21 <= 200
    assert all(w.repeated_turns >= 2 for w in windows[1:]) and windows[0].repeated_turns == 0


def test_long_reply_keeps_its_question(spark):
    # Made-up turns: a reply of 300 words, alone or late in a longer conversation.
    talk = [("system", "be kind"), ("user", "why so"), ("assistant", "w " * 300), ("user", "and then"), ("assistant", "so")]
    early = [("assistant" if i % 2 else "user", f"t{i} " * 100) for i in range(10)]
    rows = [(1, i, *t) for i, t in enumerate(talk)] + [(2, i, *t) for i, t in enumerate(talk[:1] + early + talk[1:])]
    windows = chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [w.repeated_turns for w in windows if w.conv_id == 1] == [0]
    (reply,) = [w for w in windows if w.conv_id == 2 and any(s.length == 600 for s in w.loss_spans)]
    # 21 + 318 + 21 tokens leave room for three turns of 218.
    assert reply.text.count("<|end|>") == 6 and reply.repeated_turns == 5 and "why so" in reply.text
    (after,) = [w for w in windows if w.conv_id == 2 and "and then" in w.text]
    assert "w " * 300 in after.text and len(after.loss_spans) == 1


def test_windows_hold_their_budget_in_real_tokens(spark, data_dir):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = shared_encoder(file.read())
    size = lambda text: len(encoder.encode_ordinary(text))
    turns = spark.read.parquet(os.path.join(data_dir, "sf0.01", "conversations.parquet"))
    windows = chat_windows(turns).collect()
    assert len(windows) > turns.select("conv_id").distinct().count()
    for window in windows:
        system, *others = (size(turn) for turn in window.text.split("<|end|>")[:-1])
        assert size(window.text) <= BUDGET or system + max(others, default=0) > BUDGET - 10


def test_known_token_counts_decide(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", "x", 82) for i in range(1, 7)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, n_tokens int")
    assert chat_windows(turns, 600, F.col("n_tokens")).count() == 1
    windows = chat_windows(turns, 400, F.col("n_tokens")).orderBy("window").collect()
    assert [w.text.count("<|end|>") - w.repeated_turns for w in windows] == [2, 2, 2]
    assert all(w.text.count("<|end|>") <= 4 for w in windows) and windows[-1].repeated_turns == 2


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(chat_windows(none)).count() == 0
