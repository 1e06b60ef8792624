"""Answer and shape totals per submission, kept current while rows arrive in any order.

Submissions, answers and shape rows that belong together all carry the
submission's exact time.  So every arriving row is stored under that time's date,
and a batch recomputes the totals of the dates it touches and no others, however
late its rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shapetally.functions.scalar import reporting_date
from shapetally.session import materialize, path_exists

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("reporting_day", T.DateType()),
        T.StructField("answers", T.LongType()),
        T.StructField("shapes", T.LongType()),
    ]
)
_DAY = T.StructField("day", T.DateType())
_ARRIVED = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("submission_id", T.LongType()),
        T.StructField("project_id", T.LongType()),
        T.StructField("answer_id", T.LongType()),
        T.StructField("shape_name", T.StringType()),
        T.StructField("count", T.LongType()),
        _DAY,
        T.StructField("batch", T.LongType()),
    ]
)


def arriving_rows(submissions: DataFrame, answers: DataFrame, shapes: DataFrame) -> DataFrame:
    """The three relations as one stream; rows without a time match nothing, so only submissions keep them."""
    parts = [
        submissions.select(F.lit("submission").alias("relation"), F.col("timestamp").alias("time"), F.col("id").alias("submission_id"), "project_id"),
        answers.where("submission_date IS NOT NULL").select(
            F.lit("answer").alias("relation"), F.col("submission_date").alias("time"), "submission_id", "answer_id"
        ),
        shapes.where("submission_date IS NOT NULL").select(
            F.lit("shape").alias("relation"), F.col("submission_date").alias("time"), "answer_id", "shape_name", "count"
        ),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.withColumn("day", F.to_date("time"))


def submission_totals(arrived: DataFrame) -> DataFrame:
    """Totals of every submission among ``arrived`` rows; repeated rows count once.

    A shape key with two different counts makes its submission's ``shapes`` NULL.
    """
    keys = arrived.where("relation = 'shape'").groupBy("answer_id", "time", "shape_name").agg(
        F.min(F.coalesce("count", F.lit(0))).alias("low"), F.max(F.coalesce("count", F.lit(0))).alias("high")
    )
    drawn = keys.groupBy("answer_id", "time").agg(F.sum("low").alias("drawn"), F.bool_or(F.col("low") != F.col("high")).alias("unclear"))
    answers = arrived.where("relation = 'answer'").select("submission_id", "time", "answer_id").distinct()
    held = answers.join(drawn, ["answer_id", "time"], "left").groupBy("submission_id", "time").agg(
        F.count("answer_id").alias("answers"),
        F.when(~F.coalesce(F.bool_or("unclear"), F.lit(False)), F.coalesce(F.sum("drawn"), F.lit(0))).alias("shapes"),
    )
    submissions = arrived.where("relation = 'submission'").select("submission_id", "project_id", "time", "day").distinct()
    return submissions.join(held, ["submission_id", "time"], "left").select(
        "submission_id", "project_id", reporting_date("time").alias("reporting_day"),
        F.coalesce("answers", F.lit(0)).alias("answers"),
        F.when(F.col("answers").isNull(), 0).otherwise(F.col("shapes")).cast("bigint").alias("shapes"),
        "day",
    )


def keep_live_totals(arriving: DataFrame, store: str, trigger_available_now: bool = True):
    """Start the stream that stores ``arriving`` rows and updates the totals they change.

    ``store`` holds the rows, the totals and the stream's checkpoint, so a
    restart goes on where the last run stopped.  A batch that is run again
    after a failure replaces its own rows and recomputes the same dates.
    """

    def replace(rows: DataFrame, name: str, *parts: str) -> None:
        clustered = rows.hint("rebalance", *parts).write.mode("overwrite").partitionBy(*parts)
        clustered.option("partitionOverwriteMode", "dynamic").parquet(f"{store}/{name}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = materialize(batch.withColumn("batch", F.lit(batch_id).cast("bigint")))
        days = [r[0] for r in fresh.select("day").distinct().collect()]  # dates, so a short list
        if not days:
            return
        replace(fresh, "arrived", "day", "batch")
        touched = F.col("day").isin([d for d in days if d is not None])
        touched = touched | F.col("day").isNull() if None in days else touched
        arrived = batch.sparkSession.read.schema(_ARRIVED).parquet(f"{store}/arrived")
        replace(submission_totals(arrived.where(touched)), "totals", "day")

    writer = arriving.writeStream.foreachBatch(handle).option("checkpointLocation", f"{store}/checkpoint")
    writer = writer.trigger(availableNow=True) if trigger_available_now else writer
    return writer.start()


def live_totals(spark: SparkSession, store: str) -> DataFrame:
    """The totals as they stand: one row per submission."""
    if not path_exists(spark, f"{store}/totals"):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    stored = spark.read.schema(T.StructType([*TOTALS_SCHEMA.fields, _DAY])).parquet(f"{store}/totals")
    return stored.select(*TOTALS_SCHEMA.fieldNames())
