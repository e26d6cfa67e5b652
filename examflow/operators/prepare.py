"""Preparation of responses and content before cleaning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.conditions import is_completed
from examflow.operators.keys import VERSION_KEY, lowered_content
from examflow.operators.working import SITTING_KEY, distinct_responses

MATCH_KEY = ["student_id", "activity_id", "item_position", "content_item_id", "content_item_name", "item_status"]


def refresh_max_points(content: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Replace each content row's maximum points with the catalogue maximum of its version.

    Content rows are the distinct rows with an id and a name (name lower-cased); versions
    without any non-null catalogue maximum drop out.
    """
    rows = (
        lowered_content(content)
        .where(F.col("content_item_id").isNotNull() & F.col("content_item_name").isNotNull())
        .distinct()
        .drop("max_points")
    )
    maxima = (
        lowered_content(catalogue)
        .groupBy(*VERSION_KEY)
        .agg(F.max("max_points").alias("max_points"))
        .where(F.col("max_points").isNotNull())
    )
    return rows.join(maxima, VERSION_KEY, "inner").select(
        "content_item_id", "content_item_name", "interaction_type_tag", "count_choices",
        "correct_answer", "max_points", "last_modified",
    )


def rationale_item_ids(item_versions: DataFrame) -> DataFrame:
    """Item versions carrying an interaction-type tag that contains ``rationale`` in any case."""
    return (
        item_versions.where(F.lower("interaction_type_tag").contains("rationale"))
        .select("content_item_id")
        .distinct()
    )


def rescore_rationale_items(responses: DataFrame, item_versions: DataFrame, extracted: DataFrame) -> DataFrame:
    """Take rationale items' scores from the event-log extract; unmatched rationale rows drop out.

    Rows of other items pass unchanged. A rationale row yields one row per extract row equal
    on student, sitting, position, item id, name and status; null keys never match.
    """
    base = distinct_responses(responses)
    ids = rationale_item_ids(item_versions)
    other = base.join(ids, "content_item_id", "left_anti")
    rationale = base.join(ids, "content_item_id", "left_semi")
    fresh = extracted.select(*MATCH_KEY, F.col("item_score").alias("_fresh_score"))
    patched = (
        rationale.join(fresh, MATCH_KEY, "inner")
        .withColumn("item_score", F.col("_fresh_score"))
        .drop("_fresh_score")
    )
    return other.unionByName(patched)


@dataclass(frozen=True)
class BreakFree:
    responses: DataFrame
    content: DataFrame


def break_item_names(item_versions: DataFrame) -> DataFrame:
    """Names of break screens: no tag, key or points, and no choices."""
    choices = F.col("count_choices")
    return (
        lowered_content(item_versions)
        .where(
            F.col("interaction_type_tag").isNull()
            & F.col("correct_answer").isNull()
            & F.col("max_points").isNull()
            & (choices.isNull() | (choices == F.lit(0)))
        )
        .select("content_item_name")
        .distinct()
    )


def drop_break_items(responses: DataFrame, item_versions: DataFrame) -> BreakFree:
    """Remove break screens from the distinct responses and from the content rows."""
    names = break_item_names(item_versions)
    return BreakFree(
        responses=distinct_responses(responses).join(names, "content_item_name", "left_anti"),
        content=lowered_content(item_versions).join(names, "content_item_name", "left_anti"),
    )


@dataclass(frozen=True)
class Reconciled:
    report: DataFrame
    matched: DataFrame


def reconcile_content(responses: DataFrame, item_versions: DataFrame) -> Reconciled:
    """Compare (item id, name) pairs of responses and content.

    ``report`` lists pairs found on one side only, with ``side``; ``matched`` keeps the
    distinct response rows whose pair is in the content.
    """
    def pairs(df: DataFrame) -> DataFrame:
        return (
            df.select("content_item_id", F.lower("content_item_name").alias("content_item_name"))
            .where(F.col("content_item_id").isNotNull() & F.col("content_item_name").isNotNull())
            .distinct()
        )

    left = pairs(responses).withColumn("_in_responses", F.lit(True))
    right = pairs(item_versions).withColumn("_in_content", F.lit(True))
    report = (
        left.join(right, VERSION_KEY, "full_outer")
        .where(F.col("_in_responses").isNull() | F.col("_in_content").isNull())
        .select(*VERSION_KEY, F.when(F.col("_in_content").isNull(), "responses_only").otherwise("content_only").alias("side"))
    )
    matched = distinct_responses(responses).join(pairs(item_versions), VERSION_KEY, "left_semi")
    return Reconciled(report=report, matched=matched)


def derive_test_map(working: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Each form's length from its completed sittings: min, median and max distinct items.

    The median comes from the small histogram of item counts per form rather than from the
    raw counts, so a form taken by most students never gathers its sittings in one task.
    """
    per_sitting = (
        working.where(is_completed())
        .groupBy(*SITTING_KEY, "template_name")
        .agg(F.count_distinct("content_item_name").alias("n"))
    )
    hist = per_sitting.groupBy("template_name", "n").agg(F.count("*").alias("c"))
    by_form = Window.partitionBy("template_name")
    running = Window.partitionBy("template_name").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.select(
        "template_name", "n", "c",
        F.sum("c").over(running).alias("cum"),
        F.sum("c").over(by_form).alias("total"),
    )
    lower_rank = F.floor((F.col("total") + 1) / 2)
    upper_rank = F.floor(F.col("total") / 2) + 1
    def at(rank):
        return F.min(F.when((F.col("cum") - F.col("c") < rank) & (rank <= F.col("cum")), F.col("n")))
    return ranked.groupBy("template_name").agg(
        F.min("n").alias("min_items"),
        ((at(lower_rank) + at(upper_rank)) / F.lit(2.0)).alias("median_items"),
        F.max("n").alias("max_items"),
        F.sum("c").alias("sittings"),
    ).select(
        "template_name", "min_items", "median_items", "max_items", "sittings",
        F.col("max_items").alias("num_questions"),
        F.lit(threshold).alias("response_threshold"),
        F.lit(None).cast("int").alias("minutes_allowed"),
    )


def attach_item_metadata(
    responses: DataFrame, item_versions: DataFrame, interaction_types: list[str] | None = None
) -> DataFrame:
    """Join item metadata (type tag, choice count) to the distinct responses on id and name.

    Only tagged versions count; with ``interaction_types`` only those tags are kept, with
    none every tag is. Responses without matching metadata drop out.
    """
    meta = (
        lowered_content(item_versions)
        .where(F.col("interaction_type_tag").isNotNull())
        .select(*VERSION_KEY, F.lower("interaction_type_tag").alias("interaction_type_tag"), "count_choices")
    )
    if interaction_types is not None:
        meta = meta.where(F.col("interaction_type_tag").isin(*interaction_types))
    return distinct_responses(responses).join(meta.distinct(), VERSION_KEY, "inner")


def filter_item_list(df: DataFrame, item_list: DataFrame) -> DataFrame:
    """Keep rows whose item name is on ``item_list`` (``content_item_name``, ``item_ordinal``).

    Names are compared lower-cased; the list's ordinal comes along to order reports.
    """
    wanted = item_list.select(F.lower("content_item_name").alias("content_item_name"), "item_ordinal").distinct()
    return df.join(wanted, "content_item_name", "inner")
