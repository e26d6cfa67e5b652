"""Readers for the exam-delivery tables.

Tables are stored one Parquet dataset per name under a base folder. Reads always use the
declared schema from :mod:`examflow.sources.schemas`, so Spark prunes columns and pushes
filters into the scan; the stored schema is checked once per path so that a column
missing from the files is an error instead of a silent column of nulls.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from examflow.sources.schemas import SCHEMAS

_CHECKED: set[tuple[int, str]] = set()


class MissingColumnError(ValueError):
    """A declared column is absent from the stored table."""


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def check_columns(found: T.StructType, wanted: T.StructType, what: str) -> None:
    have = set(found.fieldNames())
    missing = [f.name for f in wanted.fields if f.name not in have]
    if missing:
        raise MissingColumnError(f"{what}: missing column(s) {', '.join(missing)}")


def read_table(spark: SparkSession, base_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema."""
    schema = schema or SCHEMAS[name]
    path = table_path(base_dir, name)
    key = (id(spark), path)
    if key not in _CHECKED:
        check_columns(spark.read.parquet(path).schema, schema, path)
        _CHECKED.add(key)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy accessors for every table of one dataset folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def item_events(self) -> DataFrame:
        return self.read("item_events")

    @cached_property
    def responses(self) -> DataFrame:
        return self.read("responses")

    @cached_property
    def sittings(self) -> DataFrame:
        return self.read("sittings")

    @cached_property
    def section_starts(self) -> DataFrame:
        return self.read("section_starts")

    @cached_property
    def sitting_events(self) -> DataFrame:
        return self.read("sitting_events")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @cached_property
    def person_emails(self) -> DataFrame:
        return self.read("person_emails")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def programs(self) -> DataFrame:
        return self.read("programs")

    @cached_property
    def item_versions(self) -> DataFrame:
        return self.read("item_versions")

    @cached_property
    def item_tag_links(self) -> DataFrame:
        return self.read("item_tag_links")

    @cached_property
    def form_specs(self) -> DataFrame:
        return self.read("form_specs")
