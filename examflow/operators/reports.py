"""Reports on cleaned (or raw working) responses.

Rows flagged as repeats by the repeat-item rule are left out of every report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.conditions import NOT_REACHED, RESPONDED, attempted_expr, is_bank_sitting
from examflow.functions.text import score_text
from examflow.operators.keys import VERSION_KEY, current_keys, infer_keys, rollup_interaction_types, version_max_points
from examflow.operators.working import SITTING_KEY

MISSING_CELL = "-99"
OMITTED_CELL = "."

# Variances up to this are rounding errors of sums that cancel.
ROUNDING = 1e-9


def without_repeats(df: DataFrame) -> DataFrame:
    return df.where(~F.col("repeat")) if "repeat" in df.columns else df


def _attempted(df: DataFrame) -> Column:
    return F.col("attempted") if "attempted" in df.columns else attempted_expr("raw_response")


def _seen() -> Column:
    return F.col("item_status") != F.lit(NOT_REACHED)


def response_matrices(working: DataFrame, timed_only: bool = False) -> DataFrame:
    """Student-by-item cells of score, response and milliseconds, in long form.

    One row per student and per item name present anywhere in the data. A student's cell
    comes from their earliest exposure (sitting creation, sitting id, position). A cell is
    ``-99`` when there is no row, the row was not reached, or the value is null; ``.``
    when the row was not attempted; otherwise the value as text. With ``timed_only`` rows
    without any time on the item are left out first, so they count as never met.

    The grid is built per student: the student's cells are gathered into a list (at most one
    entry per item name), the list of all names arrives as a one-row scalar subquery, and the
    names the student never met are added by a set difference, in time linear in the names.
    """
    df = without_repeats(working).withColumn("_attempted", _attempted(working))
    if timed_only:
        df = df.where("milliseconds_used > 0")
    first = df.groupBy("student_id", "content_item_name").agg(
        F.min(
            F.struct(
                "timestamp_created", "activity_id", "item_position", "item_status", "_attempted",
                "item_score", "raw_response", "milliseconds_used",
            )
        ).alias("r")
    )

    def cell(value: Column, text: Column) -> Column:
        return (
            F.when(F.col("r").isNull() | (F.col("r.item_status") == F.lit(NOT_REACHED)) | value.isNull(), F.lit(MISSING_CELL))
            .when(~F.col("r._attempted"), F.lit(OMITTED_CELL))
            .otherwise(text)
        )

    cells = first.select(
        "student_id",
        F.struct(
            "content_item_name",
            F.struct(
                cell(F.col("r.item_score"), score_text(F.col("r.item_score"))).alias("score_cell"),
                cell(F.col("r.raw_response"), F.col("r.raw_response")).alias("response_cell"),
                cell(F.col("r.milliseconds_used"), F.col("r.milliseconds_used").cast("string")).alias("ms_cell"),
            ).alias("cells"),
        ).alias("entry"),
    )
    per_student = cells.groupBy("student_id").agg(F.collect_list("entry").alias("m"))
    names = df.select("content_item_name").distinct().agg(F.collect_list("content_item_name")).scalar()
    missing = F.struct(*(F.lit(MISSING_CELL).alias(c) for c in ("score_cell", "response_cell", "ms_cell")))
    grid = per_student.withColumn("_names", names).select(
        "student_id",
        F.explode(
            F.concat(
                F.col("m"),
                F.transform(
                    F.array_except("_names", F.transform("m", lambda e: e["content_item_name"])),
                    lambda n: F.struct(n.alias("content_item_name"), missing.alias("cells")),
                ),
            )
        ).alias("g"),
    )
    return grid.select(
        "student_id",
        F.col("g.content_item_name").alias("content_item_name"),
        F.col("g.cells.score_cell").alias("score_cell"),
        F.col("g.cells.response_cell").alias("response_cell"),
        F.col("g.cells.ms_cell").alias("ms_cell"),
    )


def matrix_columns(working: DataFrame, by_position: bool = False) -> list[str]:
    """Item names in the column order of a wide matrix: by name, or by form and position.

    An item on several forms stands where the first of them, by name, has it. One name per
    item reaches the driver, as every name becomes a column.
    """
    place = F.min(F.struct("template_name", "item_position"))
    items = without_repeats(working).groupBy("content_item_name").agg(place.alias("_place"))
    order = ["_place", "content_item_name"] if by_position else ["content_item_name"]
    return [r.content_item_name for r in items.orderBy(*order).select("content_item_name").collect()]


def response_matrix_wide(long_cells: DataFrame, value: str, item_names: list[str]) -> DataFrame:
    """One of the matrices in wide form: a row per student, a column per listed item name in that order.

    An item that nobody met is ``-99`` for all.
    """
    wide = long_cells.groupBy("student_id").pivot("content_item_name", item_names).agg(F.first(value))
    return wide.fillna(MISSING_CELL)


def _current_content(item_versions: DataFrame) -> DataFrame:
    """Points, interaction types, key and number of choices of each item name's current version."""
    tags = rollup_interaction_types(item_versions).select(*VERSION_KEY, "tags")
    return current_keys(item_versions).join(tags, VERSION_KEY, "left").select(
        "content_item_name", "max_points", "tags", "correct_answer", "count_choices"
    )


def item_statistics(working: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Per item name: exposures, attempts, mean score and difficulty (p-value), positions, dates, tags, key."""
    df = without_repeats(working)
    att = _attempted(df)
    per = df.groupBy("content_item_name").agg(
        F.count(F.when(_seen(), F.lit(1))).alias("seen"),
        F.count(F.when(att, F.lit(1))).alias("attempted"),
        F.sum(F.when(att, F.col("item_score"))).alias("total_score"),
        F.array_sort(F.collect_set("item_position")).alias("positions"),
        F.min("item_submitted_timestamp").alias("first_date"),
        F.max("item_submitted_timestamp").alias("last_date"),
    )
    mean = F.try_divide(F.col("total_score"), F.col("attempted"))
    return per.join(_current_content(item_versions), "content_item_name", "left").select(
        "content_item_name",
        "seen",
        "attempted",
        "total_score",
        mean.alias("mean_score"),
        "max_points",
        F.try_divide(mean, F.col("max_points")).alias("p_value"),
        "positions",
        "first_date",
        "last_date",
        "tags",
        "correct_answer",
        "count_choices",
    )


def item_difficulty(working: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Per item name: exposures, attempts, total and mean score, and p-value over the current maximum."""
    stats = item_statistics(working, item_versions)
    return stats.select("content_item_name", "seen", "attempted", "total_score", "mean_score", "max_points", "p_value")


def _guarded_corr(x: Column, y: Column) -> Column:
    """Pearson correlation, null unless both sides vary (so also null for fewer than two rows).

    Built from population co-moments so that a constant side gives null instead of a
    division error under ANSI arithmetic.
    """
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when((F.var_pop(x) > F.lit(0)) & (F.var_pop(y) > F.lit(0)), r)


def item_discrimination(working: DataFrame) -> DataFrame:
    """Per item name: how well the item separates strong from weak sittings.

    Each scored row is paired with its sitting's total score. ``item_total_r`` correlates
    the item score with that total; ``item_rest_r`` with the total less the item's own
    score, the usual corrected item-total correlation. Both are null when either side does
    not vary. The sitting totals come from a window on the sitting key, which the cleaned
    rows are already partitioned on; the correlations are partial aggregates per item.
    """
    df = without_repeats(working)
    total = F.sum("item_score").over(Window.partitionBy(*SITTING_KEY))
    scored = df.withColumn("_total", total).where(F.col("item_score").isNotNull())
    x, t = F.col("item_score"), F.col("_total")
    return scored.groupBy("content_item_name").agg(
        F.count("*").alias("scored_rows"),
        F.avg(x).alias("mean_score"),
        _guarded_corr(x, t).alias("item_total_r"),
        _guarded_corr(x, t - x).alias("item_rest_r"),
    )


def item_form_statistics(
    working: DataFrame, responses: DataFrame, item_versions: DataFrame | None = None, bank: bool = False
) -> DataFrame:
    """Per item and form: positions, attempts, exposures, summed score and dates, with the inferred key.

    With ``item_versions`` the interaction types (``tags``) and ``count_choices`` of the item's
    current version are added. Items that the catalogue lacks stay, with nulls; for practice
    banks (``bank``) they go.
    """
    df = without_repeats(working)
    att = _attempted(df)
    per = df.groupBy("content_item_name", "template_name").agg(
        F.array_sort(F.collect_set("item_position")).alias("positions"),
        F.count(F.when(att, F.lit(1))).alias("attempted"),
        F.count(F.when(_seen(), F.lit(1))).alias("seen"),
        F.sum(F.when(att, F.col("item_score"))).alias("total_score"),
        F.min("item_submitted_timestamp").alias("first_date"),
        F.max("item_submitted_timestamp").alias("last_date"),
    )
    keys = infer_keys(responses).select("content_item_name", "content_item_id", "inferred_key")
    found = per.join(keys, "content_item_name", "inner")
    if item_versions is None:
        return found
    content = _current_content(item_versions).select("content_item_name", "tags", "count_choices")
    return found.join(content, "content_item_name", "inner" if bank else "left")


def _with_points(df: DataFrame, item_versions: DataFrame) -> DataFrame:
    return df.join(version_max_points(item_versions), VERSION_KEY, "left")


def sitting_report(working: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Per sitting: dates, form, attempts, score, and points-based shares over delivered and responded items."""
    df = _with_points(without_repeats(working), item_versions)
    att = _attempted(df)
    per = df.groupBy(*SITTING_KEY).agg(
        F.min("timestamp_created").alias("timestamp_created"),
        F.min("timestamp_completed").alias("timestamp_completed"),
        F.min("template_name").alias("template_name"),
        F.count(F.when(att, F.lit(1))).alias("attempted"),
        F.sum(F.when(att, F.col("item_score"))).alias("score"),
        F.sum("max_points").alias("points"),
        F.sum(F.when(F.col("item_status") == F.lit(RESPONDED), F.col("max_points"))).alias("responded_points"),
    )
    return per.select(
        *SITTING_KEY, "timestamp_created", "timestamp_completed", "template_name", "attempted", "score",
        "points", "responded_points",
        F.try_divide("score", "points").alias("p_total"),
        F.try_divide("score", "responded_points").alias("p_plus"),
    )


def student_report(working: DataFrame, item_versions: DataFrame, form_specs: DataFrame | None) -> DataFrame:
    """Per student: forms taken, panel length, points seen and attempted, score, shares, sittings per form.

    The panel length sums the lengths of the forms taken. Practice banks have no fixed length:
    without ``form_specs`` it is the number of items delivered in all of the student's
    sittings, repeated exposures included.
    """
    df = _with_points(without_repeats(working), item_versions)
    att = _attempted(df)
    totals = df.groupBy("student_id").agg(
        F.count_distinct("template_name").alias("forms_taken"),
        F.sum(F.when(_seen(), F.col("max_points"))).alias("points_seen"),
        F.sum(F.when(att, F.col("max_points"))).alias("points_attempted"),
        F.sum(F.when(att, F.col("item_score"))).alias("score"),
    )
    if form_specs is None:
        lengths, taken = working.groupBy("student_id", "template_name").agg(F.count("*").alias("_len")), ["student_id", "template_name"]
    else:
        lengths, taken = form_specs.groupBy("template_name").agg(F.max("num_questions").alias("_len")), ["template_name"]
    per_form = (
        df.groupBy("student_id", "template_name")
        .agg(F.count_distinct("activity_id").alias("_sittings"))
        .join(lengths, taken, "left")
        .groupBy("student_id")
        .agg(
            F.coalesce(F.sum("_len"), F.lit(0)).cast("bigint").alias("panel_length"),
            F.map_from_entries(F.collect_list(F.struct("template_name", "_sittings"))).alias("form_counts"),
        )
    )
    return totals.join(per_form, "student_id").select(
        "student_id", "forms_taken", "panel_length", "points_seen", "points_attempted", "score",
        F.try_divide("score", "points_seen").alias("p_total"),
        F.try_divide("score", "points_attempted").alias("p_plus"),
        "form_counts",
    )


def student_item_counts(working: DataFrame) -> DataFrame:
    """Per student count-based totals: forms, rows, attempts, score, date range, score per row and per attempt."""
    df = without_repeats(working)
    att = _attempted(df)
    per = df.groupBy("student_id").agg(
        F.count_distinct("template_name").alias("forms"),
        F.count("*").alias("rows"),
        F.count(F.when(att, F.lit(1))).alias("attempted"),
        F.sum(F.when(att, F.col("item_score"))).alias("score"),
        F.min("timestamp_created").alias("first_created"),
        F.max("timestamp_created").alias("last_created"),
    )
    return per.select(
        "student_id", "forms", "rows", "attempted", "score", "first_created", "last_created",
        F.try_divide("score", "rows").alias("score_per_row"),
        F.try_divide("score", "attempted").alias("score_per_attempt"),
    )


def _points_scored(df: DataFrame) -> Column:
    """The row's score; 0 when it was not attempted or has none."""
    return F.when(_attempted(df), F.coalesce(F.col("item_score"), F.lit(0.0))).otherwise(F.lit(0.0))


def distractor_analysis(cleaned: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Per item and given answer: how often it was chosen, what it scored, and how strong its choosers are.

    A row's strength is the share of points its sitting earned on all *other* items that have
    a maximum. ``rest_chosen`` averages it over the rows with this answer, ``rest_others`` over
    the item's attempted rows with any other answer; a wrong answer with the higher
    ``rest_chosen`` points to a flawed item. Averages of nothing are null.

    The sitting totals are windows on the sitting key, a bounded group; the rest are partial aggregates.
    """
    df = _with_points(without_repeats(cleaned), item_versions)
    df = df.withColumns({"_score": _points_scored(df), "_attempted": _attempted(df)})
    sitting = Window.partitionBy(*SITTING_KEY)
    known = F.col("max_points").isNotNull()

    def of_others(value: Column) -> Column:
        own = F.when(known, value).otherwise(F.lit(0))
        return F.sum(own).over(sitting) - own

    rest = F.when(of_others(F.lit(1)) > 0, F.try_divide(of_others(F.col("_score")), of_others(F.col("max_points"))))
    answers = df.withColumn("_rest", rest).where("_attempted").groupBy(
        "content_item_name", F.col("raw_response").alias("response")
    ).agg(
        F.count("*").alias("n"),
        F.avg("_score").alias("mean_score"),
        F.coalesce(F.sum("_rest"), F.lit(0.0)).alias("_rest_sum"),
        F.count("_rest").alias("_rest_n"),
    )
    items = answers.groupBy("content_item_name").agg(
        F.sum("n").alias("_n"), F.sum("_rest_sum").alias("_all_sum"), F.sum("_rest_n").alias("_all_n")
    )
    return answers.join(items, "content_item_name").select(
        "content_item_name",
        "response",
        "n",
        (F.col("n") / F.col("_n")).alias("share"),
        "mean_score",
        F.try_divide("_rest_sum", "_rest_n").alias("rest_chosen"),
        F.try_divide(F.col("_all_sum") - F.col("_rest_sum"), F.col("_all_n") - F.col("_rest_n")).alias("rest_others"),
    )


def form_reliability(cleaned: DataFrame) -> DataFrame:
    """Per fixed form: coefficient alpha and the standard error of measurement.

    Items of a form vary between sittings, so each covariance of two items comes from the
    sittings that delivered both; pairs met together fewer than twice count as 0. ``alpha`` is
    null for forms of one item or without any variance, ``sem`` also where alpha exceeds 1.

    Pairs are formed inside a sitting, whose size the form bounds, and summed by partial aggregates.
    """
    df = without_repeats(cleaned).where(~is_bank_sitting())
    rows = df.select("template_name", *SITTING_KEY, F.col("content_item_name").alias("item"), _points_scored(df).alias("score"))
    taken = rows.groupBy("template_name", *SITTING_KEY).agg(F.array_sort(F.collect_list(F.struct("item", "score"))).alias("items"))
    first = taken.select("template_name", "items", F.posexplode("items").alias("at", "a"))
    pairs = first.select("template_name", "a", F.explode(F.slice("items", F.col("at") + 1, F.size("items"))).alias("b"))
    covariances = pairs.groupBy("template_name", F.col("a.item").alias("one"), F.col("b.item").alias("other")).agg(
        F.coalesce(F.covar_samp("a.score", "b.score"), F.lit(0.0)).alias("c")
    )
    same = F.col("one") == F.col("other")
    sums = covariances.groupBy("template_name").agg(
        F.count_if(same).alias("items"),
        F.sum(F.when(same, F.col("c")).otherwise(F.lit(0.0))).alias("_own"),
        F.sum(F.when(same, F.col("c")).otherwise(2 * F.col("c"))).alias("_all"),
    )
    k = F.col("items")
    alpha = F.when((k > 1) & (F.col("_all") > ROUNDING), k / F.nullif(k - 1, F.lit(0)) * (1 - F.try_divide("_own", "_all")))
    sittings = taken.groupBy("template_name").agg(F.count_distinct("activity_id").alias("sittings"))
    return sittings.join(sums, "template_name").withColumn("alpha", alpha).select(
        "template_name", "sittings", "items", "alpha",
        F.when(F.col("alpha") <= 1, F.sqrt(F.col("_all") * (1 - F.col("alpha")))).alias("sem"),
    )
