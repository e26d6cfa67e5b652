"""Reading the corpus tables and writing intermediate ones.

Intermediate tables are written to the folder that the session names in
``spark.checkpoint.dir``, which every executor sees, so a lost executor costs one task and
not the steps before it. Steps marked with ``only_results`` delete what they wrote on the way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from examflow.session import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Folders that the innermost step marked with ``only_results`` has written so far.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the shared checkpoint folder, or under the warehouse where none is set.

    The name includes the file system that Spark would use, so other readers find the same folder.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    whole = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{whole.rstrip('/')}/llm-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as a table in the shared folder and read back.

    What the write shuffled is deleted as soon as it ends, as nothing reads it again.
    """
    spark, path = df.sparkSession, shared_folder(df.sparkSession)
    if _written.get() is not None:
        _written.get().append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def only_results(step: Callable) -> Callable:
    """Store the frame or the tuple of frames that ``step`` returns, and delete all else that it stored.

    Steps may be nested; the results of an inner one last until the outer one ends.
    """

    @wraps(step)
    def run(*args, **options):
        made: list[str] = []
        outer, kept = _written.get(), 0
        token = _written.set(made)
        try:
            found = step(*args, **options)
            results = [stored(df) for df in (found if isinstance(found, tuple) else (found,))]
            kept = len(results)
        finally:
            _written.reset(token)
            for path in made[: len(made) - kept]:
                _delete(path)
        if outer is not None:
            outer.extend(made[-kept:])
        return tuple(results) if isinstance(found, tuple) else results[0]

    return run


def _delete(path: str) -> None:
    spark = SparkSession.active()
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
