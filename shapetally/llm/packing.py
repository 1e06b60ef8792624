"""Pack documents into padded batches with as little padding as possible.

All lengths are counted into one histogram.  Dynamic programming over it finds
the bucket boundaries that minimise padding when every document is padded to
its bucket's longest.  Inside a bucket, documents form batches that hold no
more than a budget of padded tokens.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shapetally.llm.tables import stored

BUCKETS = 16
BATCH_TOKENS = 65_536
_EXACT_LENGTHS = 4096
_ROWS_PER_PART = 50_000


def optimal_boundaries(histogram: list[tuple[int, int, int]], buckets: int = BUCKETS) -> list[int]:
    """Bucket boundaries (largest lengths) with the least total padding.

    ``histogram`` holds (longest, documents, tokens) by ascending length.  The
    best split before an entry minimises a line in the entry's length; both
    slopes and lengths are monotone, so each layer takes linear time.
    """
    count, tokens = [0], [0]
    for _, documents, total in histogram:
        count.append(count[-1] + documents)
        tokens.append(tokens[-1] + total)
    size = len(histogram)
    padding: list[int | None] = [0] + [None] * size
    layers, best = [], None
    for _ in range(min(buckets, size)):
        lines: deque[tuple[int, int, int]] = deque()
        current: list[int | None] = [None] * (size + 1)
        origin = [0] * (size + 1)
        for end in range(1, size + 1):
            if padding[end - 1] is not None:
                slope, height = -count[end - 1], padding[end - 1] + tokens[end - 1]
                while len(lines) > 1:
                    (s1, h1, _), (s2, h2, _) = lines[-2], lines[-1]
                    if (height - h1) * (s1 - s2) > (h2 - h1) * (s1 - slope):
                        break
                    lines.pop()
                lines.append((slope, height, end - 1))
            if not lines:
                continue
            length = histogram[end - 1][0]
            while len(lines) > 1 and lines[1][0] * length + lines[1][1] <= lines[0][0] * length + lines[0][1]:
                lines.popleft()
            slope, height, origin[end] = lines[0]
            current[end] = length * count[end] - tokens[end] + slope * length + height
        padding = current
        layers.append(origin)
        if padding[size] is not None and (best is None or padding[size] < best[0]):
            best = (padding[size], len(layers))
    boundaries, end = [], size
    for origin in reversed(layers[: best[1]] if best else []):
        boundaries.append(histogram[end - 1][0])
        end = origin[end]
    return boundaries[::-1]


def length_histogram(lengths: DataFrame) -> list[tuple[int, int, int]]:
    """(longest, documents, tokens) by length, from the column ``n_tokens``.

    Lengths up to 4096 are counted one by one, longer ones by their leading 12
    bits, so at most 2048 entries per doubling of the length reach the driver.
    """
    step = F.expr("shiftleft(1L, cast(greatest(floor(log2(greatest(n_tokens, 1))) - 11, 0) as int))")
    exact = F.col("n_tokens") <= _EXACT_LENGTHS
    group = F.when(exact, F.col("n_tokens")).otherwise(F.ceil(F.col("n_tokens") / step) * step)
    grouped = lengths.groupBy(group.alias("bin")).agg(F.max("n_tokens"), F.count("*"), F.sum("n_tokens"))
    return sorted(tuple(row)[1:] for row in grouped.collect())


def pack_batches(
    docs: DataFrame,
    n_tokens: Column,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Assign every row of ``docs`` to a length bucket and a batch.

    ``n_tokens`` measures a row; NULL counts as 0.  Returns one row per input
    row: the id, ``n_tokens``, ``padded_tokens`` (the bucket's boundary),
    ``batch`` and ``place`` in it.  A batch's rows times its boundary stay within
    ``batch_tokens``; a row longer than that forms a batch of its own.  Large
    buckets are dealt over parts, each with its own batches, so no task holds a
    whole bucket.  Repeated rows are packed one by one.
    """
    rows = stored(
        docs.select(
            docs[id_column].alias("id"), F.coalesce(n_tokens, F.lit(0)).cast("bigint").alias("n_tokens"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-lengths",
    )
    histogram = length_histogram(rows)
    boundaries = optimal_boundaries(histogram, buckets)
    held = [sum(n for longest, n, _ in histogram if low < longest <= high) for low, high in zip([-1, *boundaries], boundaries)]
    parts = [-(-n // _ROWS_PER_PART) for n in held]
    as_array = lambda values: F.array(*(F.lit(v).cast("bigint") for v in values or [0]))
    bucket = F.size(F.filter(as_array(boundaries), lambda b: b < F.col("n_tokens")))
    dealt = (
        rows.withColumn("bucket", bucket)
        .withColumn("padded_tokens", F.get(as_array(boundaries), F.col("bucket")))
        .withColumn("part", F.pmod(F.xxhash64("row"), F.get(as_array(parts), F.col("bucket"))))
    )
    number = F.row_number().over(Window.partitionBy("bucket", "part").orderBy(F.xxhash64("row", "id"), "row")) - 1
    fitting = F.greatest(F.lit(batch_tokens) / F.greatest("padded_tokens", F.lit(1)), F.lit(1)).cast("bigint")
    return dealt.withColumn("number", number).withColumn("fitting", fitting).select(
        F.col("id").alias(id_column), "n_tokens", "padded_tokens",
        F.concat_ws("-", "bucket", "part", F.floor(F.col("number") / F.col("fitting"))).alias("batch"),
        (F.col("number") % F.col("fitting")).cast("bigint").alias("place"),
    )
