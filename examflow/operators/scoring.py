"""Sitting, section and student scores, and the time order of each student's sittings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.conditions import OMITTED, attempted_expr
from examflow.operators.working import SITTING_KEY


def _attempted(df: DataFrame) -> Column:
    return F.col("attempted") if "attempted" in df.columns else attempted_expr("raw_response")


def _score_parts(df: DataFrame) -> list[Column]:
    att = _attempted(df)
    return [
        F.coalesce(F.sum(F.when(att, F.col("item_score"))), F.lit(0.0)).alias("raw_score"),
        F.count(F.when(att, F.lit(1))).alias("attempted"),
    ]


def form_lengths(form_specs: DataFrame) -> DataFrame:
    """One row per form name with its length, threshold and time limit."""
    return form_specs.groupBy("template_name").agg(
        F.max("num_questions").alias("num_questions"),
        F.max("response_threshold").alias("response_threshold"),
        F.max("minutes_allowed").alias("minutes_allowed"),
    )


def sitting_scores(working: DataFrame, form_specs: DataFrame) -> DataFrame:
    """Per sitting: raw score, attempted and omitted counts, share of attempted items and of the form."""
    per = working.groupBy(*SITTING_KEY, "template_name").agg(
        *_score_parts(working),
        F.count(F.when(F.col("item_status") == F.lit(OMITTED), F.lit(1))).alias("omitted"),
    )
    forms = form_lengths(form_specs).select("template_name", "num_questions")
    return per.join(forms, "template_name", "left").select(
        *SITTING_KEY,
        "raw_score",
        "attempted",
        "omitted",
        F.try_divide("raw_score", "attempted").alias("p_plus"),
        "num_questions",
        F.try_divide("raw_score", "num_questions").alias("p_total"),
        F.try_divide("attempted", "num_questions").alias("attempted_share"),
    )


def section_scores(working: DataFrame) -> DataFrame:
    """Per sitting and section: counts, raw score, shares over the section length and over attempts."""
    per = working.groupBy(*SITTING_KEY, "section_title").agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("item_status") == F.lit(OMITTED), F.lit(1))).alias("omitted"),
        *_score_parts(working),
        F.count(F.when(F.col("is_scored") == F.lit(1), F.lit(1))).alias("scored"),
    )
    return per.select(
        *SITTING_KEY,
        "section_title",
        "rows",
        "omitted",
        "attempted",
        "scored",
        "raw_score",
        F.try_divide("attempted", "rows").alias("attempted_share"),
        F.try_divide("raw_score", "rows").alias("p_total"),
        F.try_divide("raw_score", "attempted").alias("p_plus"),
    )


def student_scores(working: DataFrame) -> DataFrame:
    """Per student over all sittings: raw score, attempts, distinct items and the two shares."""
    per = working.groupBy("student_id").agg(
        *_score_parts(working), F.count_distinct("content_item_name").alias("items")
    )
    return per.select(
        "student_id",
        "raw_score",
        "attempted",
        "items",
        F.try_divide("raw_score", "attempted").alias("p_plus"),
        F.try_divide("raw_score", "items").alias("p_total"),
    )


def rank_within(df: DataFrame, group: str, order: list[str], name: str, piece: Column) -> DataFrame:
    """Number rows 1, 2, ... within each ``group`` by ``order``, without a window over a whole group.

    ``piece`` cuts a group into pieces and must not fall as ``order`` rises (the month of a
    leading timestamp, say). Each piece is numbered on its own, so a very active group spreads
    over many tasks; its offset is the number of the group's rows in earlier pieces.
    """
    cut = df.withColumn("_piece", piece)
    local = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(group, "_piece").agg(F.count("*").alias("_n")).select(
        F.col(group).alias("_group"), F.col("_piece").alias("_of"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        cut.withColumn("_local", local)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & F.col("_piece").eqNullSafe(F.col("_of")))
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
        .drop("_piece", "_local", "_group", "_of", "_offset")
    )


def sitting_order(sittings: DataFrame) -> DataFrame:
    """Number each student's distinct sittings 1, 2, ... by creation time, ties to the smaller id."""
    distinct = sittings.select("student_id", "activity_id", "timestamp_created").distinct()
    ranked = rank_within(distinct, "student_id", ["timestamp_created", "activity_id"], "sitting_order", F.trunc("timestamp_created", "month"))
    return ranked.select("student_id", "activity_id", "sitting_order")


def practice_bank_scores(cleaned: DataFrame) -> DataFrame:
    """Per practice-bank sitting its place in the student's sequence and its scores, with the student's overall result.

    A bank has no fixed length, so the student's total is measured against ``bank_items``, the
    distinct item names met by anyone. Shares of nothing attempted are null.
    """
    per = cleaned.groupBy(*SITTING_KEY).agg(
        F.min("timestamp_created").alias("timestamp_created"), F.count("*").alias("items"), *_score_parts(cleaned)
    )
    ranked = rank_within(per, "student_id", ["timestamp_created", "activity_id"], "sitting_order", F.trunc("timestamp_created", "month"))
    students = per.groupBy("student_id").agg(
        F.sum("raw_score").alias("student_raw_score"), F.sum("attempted").alias("student_attempted")
    )
    bank_items = cleaned.select("content_item_name").distinct().agg(F.count("*")).scalar()
    return ranked.join(students, "student_id").withColumn("bank_items", bank_items).select(
        *SITTING_KEY, "sitting_order", "items", "attempted", "raw_score",
        F.try_divide("raw_score", "items").alias("p_total"),
        F.try_divide("raw_score", "attempted").alias("p_plus"),
        "student_raw_score", "student_attempted", "bank_items",
        F.try_divide("student_raw_score", "bank_items").alias("student_p_total"),
        F.try_divide("student_raw_score", "student_attempted").alias("student_p_plus"),
    )
