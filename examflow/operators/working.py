"""The working response set and the row-tracking columns every rule reads and writes.

The working set joins the distinct response rows (item names lower-cased) to the distinct
sitting rows on sitting and student. It is hash-partitioned on ``(activity_id, student_id)``
by that join, and every sitting-level rule keys on exactly that pair, so the rules that
follow add no shuffle of the fact table.

Cleaning tags rows rather than filtering them: ``rejected_at`` holds the index of the first
step that removed a row and ``omitted_at`` the first step that recoded it. A rule looks only
at rows that are still alive, so running the rules one after another over the tagged frame
gives the same rows as filtering after each rule, while one frame still answers the
per-step ledgers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.conditions import OMIT_CODE, OMITTED, attempted_expr, is_true

SITTING_KEY = ["activity_id", "student_id"]

SITTING_ATTRIBUTES = [
    "enrollment_id",
    "template_id",
    "template_name",
    "sequence_title",
    "sequence_type",
    "timestamp_created",
    "timestamp_completed",
    "tutor_mode",
    "status",
]

REJECTED_AT = "rejected_at"
OMITTED_AT = "omitted_at"

# Columns of a working row as the single-rule reports show it.
ROW_COLUMNS = [
    "activity_id",
    "student_id",
    "item_position",
    "content_item_id",
    "content_item_name",
    "item_status",
    "raw_response",
    "item_score",
    "milliseconds_used",
]
RECODED_COLUMNS = ROW_COLUMNS + ["attempted", "original_response", "original_score"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Response rows with lower-cased item names, exact repeats removed."""
    return responses.withColumn("content_item_name", F.lower("content_item_name")).distinct()


def distinct_sittings(sittings: DataFrame) -> DataFrame:
    return sittings.distinct()


def working_responses(responses: DataFrame, sittings: DataFrame) -> DataFrame:
    """Distinct responses inner-joined to distinct sittings on sitting and student.

    Both sides are partitioned on that key first, so removing repeats, the join and the
    sitting-level rules after it share one shuffle of each table. The sittings, a tenth of the
    responses, are looked up by hash, so the responses are not sorted for the join.
    """
    sit = distinct_sittings(sittings.repartition(*SITTING_KEY)).select(*SITTING_KEY, *SITTING_ATTRIBUTES).hint("shuffle_hash")
    return distinct_responses(responses.repartition(*SITTING_KEY)).join(sit, SITTING_KEY, "inner")


def with_tracking(df: DataFrame) -> DataFrame:
    """Add the cleaning columns that are not there yet.

    ``attempted`` starts as "response is neither null nor the omission code"; the original
    response, score and status are saved once, so a second recode keeps the first originals.
    """
    cols = set(df.columns)
    add: dict[str, Column] = {}
    if "attempted" not in cols:
        add["attempted"] = attempted_expr("raw_response")
    if "original_response" not in cols:
        add["original_response"] = F.col("raw_response")
    if "original_score" not in cols:
        add["original_score"] = F.col("item_score")
    if "original_status" not in cols:
        add["original_status"] = F.col("item_status")
    if REJECTED_AT not in cols:
        add[REJECTED_AT] = F.lit(None).cast("int")
    if OMITTED_AT not in cols:
        add[OMITTED_AT] = F.lit(None).cast("int")
    if "repeat" not in cols:
        add["repeat"] = F.lit(False)
    return df.withColumns(add) if add else df


def alive() -> Column:
    return F.col(REJECTED_AT).isNull()


def surviving(df: DataFrame) -> DataFrame:
    """Rows no step has rejected."""
    return df.where(alive())


def sitting_window() -> Window:
    return Window.partitionBy(*SITTING_KEY)


def reject_rows(df: DataFrame, condition: Column, step: int) -> DataFrame:
    """Reject live rows meeting ``condition``; a null condition is false."""
    hit = alive() & is_true(condition)
    return df.withColumn(REJECTED_AT, F.when(hit, F.lit(step)).otherwise(F.col(REJECTED_AT)))


def sitting_any(condition: Column) -> Column:
    """True on every row of a sitting in which some live row meets ``condition``.

    A sitting is one student taking one form once, a bounded group, so the window stays
    small; it is partitioned on the key the working set is already partitioned on.
    """
    return F.max(F.when(alive() & is_true(condition), F.lit(1))).over(sitting_window()).isNotNull()


def sitting_sum(value: Column) -> Column:
    """Sum of ``value`` over the live rows of the sitting (null when none is non-null)."""
    return F.sum(F.when(alive(), value)).over(sitting_window())


def sitting_count(condition: Column | None = None) -> Column:
    cond = alive() if condition is None else alive() & is_true(condition)
    return F.count(F.when(cond, F.lit(1))).over(sitting_window())


def reject_sittings(df: DataFrame, condition: Column, step: int) -> DataFrame:
    """Reject every live row of a sitting in which some live row meets ``condition``."""
    return reject_rows(df, sitting_any(condition), step)


def reject_sittings_in(df: DataFrame, sittings: DataFrame, step: int) -> DataFrame:
    """Reject the live rows of the sittings listed in ``sittings`` (keyed by sitting and student).

    ``sittings`` is a small derived table; joining it on the partitioning key leaves the
    fact table where it is.
    """
    hits = sittings.select(*SITTING_KEY).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(hits, SITTING_KEY, "left")
    return reject_rows(joined, F.col("_hit"), step).drop("_hit")


def reject_students(df: DataFrame, condition: Column, step: int) -> DataFrame:
    """Reject all live rows of every student with a live row meeting ``condition``.

    Students can be very unequal in size, so the fact table is never shuffled by student:
    the offending students are found by a partial aggregate, matched against the small
    table of live sitting keys, and the resulting sittings are joined back on the
    partitioning key.
    """
    bad_students = df.where(alive() & is_true(condition)).select("student_id").distinct()
    live_sittings = df.where(alive()).select(*SITTING_KEY).distinct()
    bad_sittings = live_sittings.join(bad_students, "student_id", "left_semi")
    return reject_sittings_in(df, bad_sittings, step)


def recode_rows(df: DataFrame, condition: Column, step: int = 0) -> DataFrame:
    """Turn live rows meeting ``condition`` into omissions.

    The response becomes the omission code, the score 0, ``attempted`` false and the status
    omitted; the saved originals are untouched. A null condition is false.
    """
    df = with_tracking(df)
    hit = alive() & is_true(condition)
    return df.withColumns(
        {
            "raw_response": F.when(hit, F.lit(OMIT_CODE)).otherwise(F.col("raw_response")),
            "item_score": F.when(hit, F.lit(0.0)).otherwise(F.col("item_score")),
            "attempted": F.when(hit, F.lit(False)).otherwise(F.col("attempted")),
            "item_status": F.when(hit, F.lit(OMITTED)).otherwise(F.col("item_status")),
            OMITTED_AT: F.coalesce(F.col(OMITTED_AT), F.when(hit, F.lit(step))),
        }
    )
