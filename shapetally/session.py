"""Session settings and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on.  Adaptive execution re-plans joins from the
# sizes it measures (broadcasting only sides that prove small), splits skewed
# partitions and coalesces small ones.  Runtime bloom filters let a selective
# side (one day's submissions) prune the scan of a large one (all tasks)
# before it is shuffled.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    # Long-running streams would otherwise fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_conf(
    input_bytes: int,
    partition_bytes: int = 256 * 1024**2,
    minimum_partitions: int = 200,
) -> dict[str, str]:
    """Partition sizing for a run over ``input_bytes`` of source data.

    The initial shuffle partition count keeps each partition near
    ``partition_bytes`` even if a shuffle carried all input, so sort and hash
    buffers fit executor memory without spilling; adaptive execution then
    coalesces partitions that turn out smaller.  Scans split files at the same
    size.
    """
    partitions = max(minimum_partitions, -(-int(input_bytes) // int(partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
    }


def build_session(
    master: str | None = None,
    app_name: str = "shapetally",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the recommended settings applied.

    The web UI stays off (it opens a port) unless ``conf`` turns it on.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {"spark.ui.enabled": "false", **RECOMMENDED_CONF, **(conf or {})}
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep stream checkpoints, materialised intermediates and default
    report tables there, because every executor can reach it.
    """
    location = spark.conf.get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder shared by the cluster"
        )
    return location.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Store a frame with a reliable ``checkpoint()`` in the shared folder.

    Later actions read the stored data instead of recomputing the plan, and a
    lost executor's share is read back rather than recomputed from sources.
    The context's checkpoint folder is taken from the session's setting when
    it has none of its own.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/shapetally/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, location: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(conf).exists(path)


def folder_names(spark: SparkSession, location: str) -> list[str]:
    """Names of the entries of a folder, from one listing; none if it does not exist."""
    if not path_exists(spark, location):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    entries = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    return [entry.getPath().getName() for entry in entries]
