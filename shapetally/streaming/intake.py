"""Submissions as a stream, stored by reporting day, each id once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally import schemas
from shapetally.functions.scalar import reporting_date
from shapetally.session import materialize, path_exists

STORE_SCHEMA = T.StructType(
    schemas.SUBMISSION.fields + [T.StructField("reporting_day", T.DateType())]
)


def intake_submissions(
    submissions: DataFrame, store: str, checkpoint: str, trigger_available_now: bool = True
):
    """Start the stream that files each submission under its reporting day.

    No watermark drops late rows.  Instead of keeping every id in streaming
    state forever, each micro-batch is deduplicated against the stored rows of
    only the reporting days it touches (a partition filter on the store), so a
    replayed or repeated submission is stored once and a batch replayed after
    a failure writes nothing twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = materialize(
            batch.dropDuplicates(["id"]).withColumn("reporting_day", reporting_date("timestamp"))
        )
        if fresh.isEmpty():
            return
        if path_exists(spark, store):
            # The batch's reporting days (a short list of dates) become a
            # literal partition filter, so only those days' files are read.
            days = [r[0] for r in fresh.select("reporting_day").distinct().collect()]
            stored_ids = (
                spark.read.schema(STORE_SCHEMA)
                .parquet(store)
                .where(F.col("reporting_day").isin(days))
                .select("id")
            )
            fresh = fresh.join(stored_ids, "id", "left_anti")
        fresh.select(*STORE_SCHEMA.fieldNames()).hint("rebalance", "reporting_day").write.mode(
            "append"
        ).partitionBy("reporting_day").parquet(store)

    writer = submissions.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def stored_submissions(spark, store: str) -> DataFrame:
    """The intake store under its declared schema."""
    if not path_exists(spark, store):
        return spark.createDataFrame([], STORE_SCHEMA)
    return spark.read.schema(STORE_SCHEMA).parquet(store).select(*STORE_SCHEMA.fieldNames())
