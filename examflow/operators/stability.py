"""Whether an item keeps behaving the same: over time, and between groups of students."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from examflow.operators.calibration import scored_attempts, shares_of_points
from examflow.operators.working import SITTING_KEY

# Differences of sums of squares up to this part of the whole are rounding errors.
ROUNDING = 1e-9


def find_item_drift(cleaned: DataFrame, item_versions: DataFrame) -> DataFrame:
    """The week that best splits an item's results in two, where it became easier or harder.

    Rows are summed per item and week (from Monday); running sums then give, for every week but the
    first, how well the means before it and from it on explain the shares of points. Returns per item
    ``n``, ``change_week``, ``n_before``, ``mean_before``, ``mean_after`` and ``explained`` (part of
    all variance). Of equally good weeks the earliest counts. Items of one week have no change.
    """
    week = F.date_trunc("week", "timestamp_created").cast("date").alias("week")
    weeks = shares_of_points(cleaned, item_versions).groupBy("content_item_name", week).agg(
        F.count("*").alias("rows"), F.sum("share").alias("total"), F.sum(F.col("share") * F.col("share")).alias("squares")
    )
    item = Window.partitionBy("content_item_name")
    earlier = item.orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    sums = weeks.select(
        "content_item_name", "week", F.sum("rows").over(item).alias("n"), F.sum("total").over(item).alias("all"), F.sum("squares").over(item).alias("squares"),
        F.sum("rows").over(earlier).alias("n_before"), F.sum("total").over(earlier).alias("before"),
    )
    n_after, after = F.col("n") - F.col("n_before"), F.col("all") - F.col("before")
    spread = F.col("squares") - F.col("all") * F.col("all") / F.col("n")
    # What the split explains is the squared gap between both means, so nothing cancels.
    gap = F.col("before") / F.col("n_before") - after / n_after
    split = sums.withColumns({
        "spread": spread, "gained": gap * gap * F.col("n_before") * n_after / F.col("n"),
        "mean_before": F.col("before") / F.col("n_before"), "mean_after": after / n_after,
    })
    best = F.max("gained").over(item)
    first = F.row_number().over(item.orderBy((F.col("gained") >= F.col("_best") - ROUNDING * F.col("squares")).desc_nulls_last(), "week"))
    chosen = split.withColumn("_best", best).withColumn("_first", first).where("_first = 1")
    changed = F.col("n_before").isNotNull()
    explained = F.when(F.col("spread") > ROUNDING * F.col("squares"), F.round(F.col("gained") / F.col("spread"), 6))
    return chosen.select(
        "content_item_name", "n", F.when(changed, F.col("week")).alias("change_week"), "n_before", "mean_before", "mean_after",
        F.when(changed, explained).alias("explained"),
    )


def differential_item_functioning(cleaned: DataFrame, item_versions: DataFrame, purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Whether an item favours the students of one program over equally able students of the others.

    Students are matched by form and number of full scores in the sitting. Returns per item and program the
    rows of the program (``n``) and of all others, and the common odds ratio over the strata: above 1 the
    item favours the program; null where it is undefined. Rows without a program take no part.

    Counts per item, stratum and program are partial aggregates; only strata the program met add to its ratio.
    """
    program = purchases.join(products, "product_id").select("enrollment_id", "program_id")
    rows = scored_attempts(cleaned, item_versions).join(program, "enrollment_id")
    matched = rows.withColumn("level", F.sum("full").over(Window.partitionBy(*SITTING_KEY)))
    stratum = ["content_item_name", "template_name", "level"]
    own = matched.groupBy(*stratum, "program_id").agg(F.sum("full").alias("a"), F.sum(1 - F.col("full")).alias("b"))
    every = own.groupBy(*stratum).agg(F.sum("a").alias("_a"), F.sum("b").alias("_b"))
    size = F.col("_a") + F.col("_b")
    ratios = own.join(every, stratum).groupBy("content_item_name", "program_id").agg(
        F.sum(F.col("a") + F.col("b")).alias("n"),
        F.sum(F.col("a") * (F.col("_b") - F.col("b")) / size).alias("_for"), F.sum(F.col("b") * (F.col("_a") - F.col("a")) / size).alias("_against"),
    )
    totals = ratios.groupBy("content_item_name").agg(F.sum("n").alias("_n"))
    return ratios.join(totals, "content_item_name").select(
        "content_item_name", "program_id", "n", (F.col("_n") - F.col("n")).alias("n_others"), F.try_divide("_for", "_against").alias("odds_ratio")
    )
