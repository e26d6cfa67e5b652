"""Dataset jobs for loading, preparing content and resolving answer keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.text import canonical_response
from examflow.operators import keys as K
from examflow.operators import prepare as P
from examflow.operators.scoring import rank_within
from examflow.operators.working import ROW_COLUMNS, distinct_responses, working_responses
from examflow.sources.extracts import load_extracts as load
from examflow.sources.sinks import publish
from examflow.sources.tables import Tables

# Item names of the standard report list: clinical-judgment items and the calibration anchor.
REPORT_ITEM_PREFIX = "cj-"
REPORT_ANCHOR_ITEM = "anchor-calib-001"

# Interaction types kept when item metadata is attached for the standard analysis.
METADATA_TYPES = ["multiple-choice", "bowtie", "multiple-select-sata"]


def load_extracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses loaded with declared schemas, exact repeats and rows missing required values removed."""
    return load(spark, base_dir).responses


def write_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct responses as the table ``responses``, by student, sitting and position, and return them."""
    return publish(distinct_responses(Tables(spark, base_dir).responses), "responses", out_dir)


def refresh_max_points(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.refresh_max_points(t.item_versions, t.item_versions)


def canonicalize_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw response with its canonical and first-seen-order forms."""
    t = Tables(spark, base_dir)
    return (
        t.responses.select("raw_response")
        .distinct()
        .select(
            "raw_response",
            canonical_response("raw_response").alias("canonical"),
            canonical_response("raw_response", re_order=False).alias("first_seen"),
        )
    )


def drop_break_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.drop_break_items(t.responses, t.item_versions).responses.select(*ROW_COLUMNS)


def rollup_interaction_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.rollup_interaction_types(Tables(spark, base_dir).item_versions)


def canonicalize_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.canonicalize_keys(Tables(spark, base_dir).item_versions)


def reconcile_content(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.reconcile_content(t.responses, t.item_versions).report


def derive_test_map(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.derive_test_map(working_responses(t.responses, t.sittings))


def attach_item_metadata(spark: SparkSession, base_dir: str, interaction_types: list[str] | None = METADATA_TYPES) -> DataFrame:
    t = Tables(spark, base_dir)
    return P.attach_item_metadata(t.responses, t.item_versions, interaction_types).select(
        "activity_id", "student_id", "item_position", "content_item_id", "content_item_name", "item_status",
        "raw_response", "item_score", "milliseconds_used", "interaction_type_tag", "count_choices",
    )


def report_item_list(item_versions: DataFrame, prefix: str = REPORT_ITEM_PREFIX, anchor: str = REPORT_ANCHOR_ITEM) -> DataFrame:
    """The report item list: matching content names, numbered 1, 2, ... in ascending name order.

    The numbering is a distributed rank (range partitions plus per-partition offsets), so
    it needs neither a global window nor a list of all names in one row.
    """
    names = (
        K.lowered_content(item_versions)
        .where(F.col("content_item_name").startswith(prefix) | (F.col("content_item_name") == F.lit(anchor)))
        .select("content_item_name")
        .distinct()
    )
    ranked = rank_within(names.withColumn("_list", F.lit(0)), "_list", ["content_item_name"], "item_ordinal", F.substring("content_item_name", 1, 6))
    return ranked.select("content_item_name", "item_ordinal")


def filter_item_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    kept = P.filter_item_list(distinct_responses(t.responses), report_item_list(t.item_versions))
    return kept.select(*ROW_COLUMNS, "item_ordinal")


def conflicting_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.conflicting_keys(Tables(spark, base_dir).item_versions)


def current_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.current_keys(Tables(spark, base_dir).item_versions)


def superseded_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.superseded_keys(Tables(spark, base_dir).item_versions)


def infer_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return K.infer_keys(Tables(spark, base_dir).responses)


def describe_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.describe_key_conflicts(t.responses, t.item_versions)


def resolve_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return K.resolve_keys(t.item_versions, t.responses).keys
