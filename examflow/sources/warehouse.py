"""Reading a warehouse query result as a table over JDBC, split across readers.

The caller supplies the connection options (URL, driver, credentials); none are built in.
The read is split into ``num_partitions`` ranges of a numeric column so that the
warehouse is queried by many tasks at once instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load_warehouse_table(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read the result of ``query`` split into ranges of ``partition_column``.

    Bounds only decide the split points; rows outside them are still read by the first and
    last ranges.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) AS warehouse_query")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
