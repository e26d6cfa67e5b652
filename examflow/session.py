"""Session helpers: a configured session for local runs, and lineage cuts in the shared folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, shuffle_partitions: int = 8, app_name: str = "examflow") -> SparkSession:
    """A session with adaptive execution on (runtime coalescing, skew-join splitting, broadcast by measured size)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``), if any."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    return current or None


def output_root(spark: SparkSession) -> str:
    """Folder for tables written without a folder of their own.

    The shared checkpoint folder; without one a relative path, which Spark resolves against
    the default file system, so it is shared on a cluster and local on one machine.
    """
    return (checkpoint_dir(spark) or "spark-warehouse").rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once so several readers share it and a lost executor does not replay the plan.

    With a shared checkpoint folder the frame is written there (a reliable checkpoint);
    without one it is persisted to memory and disk, which Spark recomputes from lineage if
    an executor is lost.
    """
    spark = df.sparkSession
    folder = checkpoint_dir(spark)
    if folder:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(folder)
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
