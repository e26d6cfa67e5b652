"""Loading the response, sitting and content extracts.

The extracts are read with declared schemas (Parquet tables, or delimited text with a
header such as the tab-separated export files), exact repeats are removed, and rows
missing a required value are dropped. A column absent from the input is an error.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.sources.schemas import ITEM_VERSIONS, RESPONSES, SITTINGS
from examflow.sources.tables import check_columns, read_table

RESPONSES_REQUIRED = ("student_id", "activity_id", "item_section_position", "raw_response")
SITTINGS_REQUIRED = ("student_id", "activity_id")
CONTENT_REQUIRED = ("content_item_name", "content_item_id")


@dataclass(frozen=True)
class Extracts:
    responses: DataFrame
    sittings: DataFrame
    content: DataFrame


def clean_extract(df: DataFrame, required: tuple[str, ...] | list[str]) -> DataFrame:
    """Remove exact repeats and rows with a null in any required column."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"required column(s) not in the extract: {', '.join(missing)}")
    return df.distinct().dropna(subset=list(required))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read a delimited text extract with a header row, checking the header against ``schema``."""
    header = spark.read.option("header", True).option("sep", sep).csv(path).schema
    check_columns(header, schema, path)
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(path)
        .select(*[F.col(f.name) for f in schema.fields])
    )


def load_extracts(
    spark: SparkSession,
    base_dir: str,
    responses_required: tuple[str, ...] = RESPONSES_REQUIRED,
    sittings_required: tuple[str, ...] = SITTINGS_REQUIRED,
    content_required: tuple[str, ...] = CONTENT_REQUIRED,
) -> Extracts:
    """Load the three extracts stored as tables under ``base_dir``."""
    return Extracts(
        responses=clean_extract(read_table(spark, base_dir, "responses", RESPONSES), responses_required),
        sittings=clean_extract(read_table(spark, base_dir, "sittings", SITTINGS), sittings_required),
        content=clean_extract(read_table(spark, base_dir, "item_versions", ITEM_VERSIONS), content_required),
    )


def load_delimited_extracts(
    spark: SparkSession,
    responses_path: str,
    sittings_path: str,
    content_path: str,
    sep: str = "\t",
    responses_required: tuple[str, ...] = RESPONSES_REQUIRED,
    sittings_required: tuple[str, ...] = SITTINGS_REQUIRED,
    content_required: tuple[str, ...] = CONTENT_REQUIRED,
) -> Extracts:
    """Load the three extracts from delimited text files (tab-separated by default)."""
    return Extracts(
        responses=clean_extract(read_delimited(spark, responses_path, RESPONSES, sep), responses_required),
        sittings=clean_extract(read_delimited(spark, sittings_path, SITTINGS, sep), sittings_required),
        content=clean_extract(read_delimited(spark, content_path, ITEM_VERSIONS, sep), content_required),
    )
