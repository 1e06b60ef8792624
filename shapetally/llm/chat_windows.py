"""Format conversations as training windows within a token budget.

A conversation within the budget is one window.  Running sums of the turns'
tokens cut a longer one between turns, and each window repeats the system turn
and as many of the turns before it as the budget leaves.  Only assistant texts are trained on, each once: where a
window repeats them they are masked.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUDGET = 1024
_TURN, _SAYS, _END = "<|turn|>", "<|says|>", "<|end|>"
_PIECES = r"[A-Za-z]{1,2}|[^A-Za-z ]| (?= )"
_WIDE = r"[\x{800}-\x{10FFFF}]"
_MARK_TOKENS = 18  # a turn's marks and role, spelled out as ordinary text


def estimated_tokens(text: Column) -> Column:
    """About how many byte-level BPE tokens a text takes, rather too many than too few.

    Two letters count as a token, so does any other character but a single
    blank; characters of three or more bytes count as three.  In prose that is
    some 15% above the true count.
    """
    return F.regexp_count(text, F.lit(_PIECES)) + 2 * F.regexp_count(text, F.lit(_WIDE))


def escaped(text: Column) -> Column:
    """Break control strings of chat templates with a backslash; backslashes double."""
    doubled = F.regexp_replace(text, r"\\", r"\\\\")
    return F.regexp_replace(doubled, r"(<(?=\||/?s>)|\[(?=/?INST\]))", r"$1\\")


def unescaped(text: Column) -> Column:
    """The original of an escaped text."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def chat_windows(turns: DataFrame, budget: int = BUDGET, text_tokens: Column | None = None) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) as windows within ``budget`` tokens.

    ``text_tokens`` is the length of a turn's text in tokens, where it is known
    (NULL counts as 0); otherwise ``estimated_tokens`` of the escaped text.

    Returns one row per window: ``conv_id``, ``window`` (from 1), ``text``,
    ``loss_spans`` (start and length, in code points, of the text to train on) and
    ``repeated_turns``, how many leading turns earlier windows hold already.
    A turn is never cut: one above a quarter of the budget shares its window with
    repeated turns only, and may exceed the budget.  Turns follow ``turn``, then role and text; repeated
    rows are turns of their own.  NULL roles and texts count as empty, and a
    NULL ``conv_id`` is one conversation.  Other columns are left out.
    """
    role, text = (F.coalesce(turns[c], F.lit("")) for c in ("role", "text"))
    length = estimated_tokens(escaped(text)) if text_tokens is None else F.coalesce(text_tokens, F.lit(0))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), length.alias("length")).select(
        "conv_id", "turn", "role", "text",
        F.concat(F.lit(_TURN), escaped(F.col("role")), F.lit(_SAYS)).alias("head"), escaped(F.col("text")).alias("body"),
        (F.col("length") + _MARK_TOKENS).cast("bigint").alias("tokens"),
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    whole, own = Window.partitionBy("conv_id"), Window.partitionBy("conv_id", "window")
    rows = (
        rows.withColumn("place", F.row_number().over(in_order))
        .withColumn("end", F.sum("tokens").over(so_far))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("system", (F.col("place") == 1) & (F.col("role") == "system"))
        .withColumn("system_tokens", F.max(F.when(F.col("system"), F.col("tokens")).otherwise(0)).over(whole))
        .withColumn("whole", F.max("end").over(whole) <= budget)
        .withColumn("long", (F.col("tokens") > budget // 4) & ~F.col("whole"))
        .withColumn("cut", (F.col("long") | F.coalesce(F.lag("long").over(in_order), F.lit(False))).cast("int"))
        .withColumn("stretch", F.sum("cut").over(so_far))
    )
    offset = F.col("start") - F.min("start").over(Window.partitionBy("conv_id", "stretch"))
    rows = rows.withColumn("bucket", F.when(F.col("whole"), 0).otherwise(F.floor(offset / (budget // 2))))
    rows = rows.withColumn("window", F.dense_rank().over(Window.partitionBy("conv_id").orderBy("stretch", "bucket")))

    # The system turn goes to every window, another turn also to the later windows
    # that end within the budget counted from its start.
    ahead = Window.partitionBy("conv_id").orderBy("start").rangeBetween(0, budget)
    rows = (
        rows.withColumn("windows", F.max("window").over(whole))
        .withColumn("last", F.col("end") == F.max("end").over(own))
        .withColumn("ends", F.collect_list(F.when(F.col("last"), F.struct("window", "end"))).over(ahead))
    )
    reach = F.col("start") + budget - F.col("system_tokens")
    held_by = F.when(F.col("system"), F.sequence(F.lit(1), F.col("windows"))).otherwise(
        F.transform(F.filter("ends", lambda e: (e["window"] == F.col("window")) | (e["end"] <= reach)), lambda e: e["window"])
    )
    placed = rows.withColumn("holder", F.explode(held_by)).select(
        "conv_id", "holder", "place", "head", "body",
        (F.col("holder") != F.col("window")).alias("repeated"), (F.col("role") == "assistant").alias("target"),
    )
    segment = F.concat("head", "body", F.lit(_END))
    before = Window.partitionBy("conv_id", "holder").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("segment", segment).withColumn("offset", F.coalesce(F.sum(F.length("segment")).over(before), F.lit(0)))
    loss = F.when(
        F.col("target") & ~F.col("repeated"),
        F.struct((F.col("offset") + F.length("head")).alias("start"), F.length("body").cast("bigint").alias("length")),
    )
    packed = placed.groupBy("conv_id", "holder").agg(
        F.array_sort(F.collect_list(F.struct("place", "segment"))).alias("segments"),
        F.array_sort(F.collect_list(loss)).alias("loss_spans"),
        F.count_if("repeated").cast("int").alias("repeated_turns"),
    )
    return packed.select(
        "conv_id", F.col("holder").alias("window"), F.array_join("segments.segment", "").alias("text"), "loss_spans", "repeated_turns"
    )


def read_conversations(windows: DataFrame) -> DataFrame:
    """Read formatted windows back into conversations.

    Returns per conversation: ``turns`` (role and text, in order), ``loss_texts``
    (what is trained on, in order) and ``formatted_chars``.
    """
    segments = F.split("text", r"<\|end\|>")
    fresh = F.slice(segments, F.col("repeated_turns") + 1, F.size(segments) - 1 - F.col("repeated_turns"))

    def turn(segment: Column) -> Column:
        parts = F.split(segment, r"<\|says\|>")
        return F.struct(
            unescaped(F.substring(parts[0], F.lit(len(_TURN) + 1), F.length(parts[0]))).alias("role"), unescaped(parts[1]).alias("text")
        )

    loss = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    read = windows.select(
        "conv_id", "window", F.transform(fresh, turn).alias("turns"), loss.alias("loss_texts"), F.length("text").alias("chars")
    )
    whole = read.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("window", "turns", "loss_texts"))).alias("read"), F.sum("chars").alias("formatted_chars")
    )
    return whole.select("conv_id", F.flatten("read.turns").alias("turns"), F.flatten("read.loss_texts").alias("loss_texts"), "formatted_chars")


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Turns and trained text of each conversation, read back and hashed."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss_texts", "")
    return read_conversations(windows).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
