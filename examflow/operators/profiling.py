"""Table profiling: correlations, value types, numeric coercion, join sizes, timing profile.

Each profile is one aggregate pass over the table (partial aggregation on every task),
reshaped into rows afterwards; nothing is brought to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.functions.text import is_all_digits, to_integer_if_digits


def _pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over rows where both are present; null with under two rows or zero variance."""
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def _long(one_row: DataFrame, entries: list[tuple[list[str], str]], names: list[str]) -> DataFrame:
    """Turn one aggregate row into rows: each entry is (label values, aggregate column alias)."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for v, n in zip(labels, names[:-1])], F.col(alias).alias(names[-1]))
        for labels, alias in entries
    ]
    return one_row.select(F.explode(F.array(*structs)).alias("e")).select(*[F.col(f"e.{n}").alias(n) for n in names])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (a column with itself included)."""
    aggs, entries = [], []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            alias = f"_c{len(aggs)}"
            aggs.append(_pearson(F.col(a).cast("double"), F.col(b).cast("double")).alias(alias))
            entries.append(([a, b], alias))
            if a != b:
                entries.append(([b, a], alias))
    return _long(df.agg(*aggs), entries, ["col_a", "col_b", "corr"])


def point_biserial(df: DataFrame, target: str, features: list[str]) -> DataFrame:
    """Correlation of a 0/1 target with each feature, over rows where the target is 0 or 1."""
    rows = df.where(F.col(target).isin(0, 1))
    aggs = [_pearson(F.col(target).cast("double"), F.col(f).cast("double")).alias(f"_c{i}") for i, f in enumerate(features)]
    entries = [([f], f"_c{i}") for i, f in enumerate(features)]
    return _long(rows.agg(*aggs), entries, ["feature", "corr"])


def profile_value_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: nulls, all-digit values and other values (so ``-1``, ``1.5``, ``''`` are text)."""
    aggs, entries = [], []
    for i, c in enumerate(columns):
        x = F.col(c)
        aggs += [
            F.count_if(x.isNull()).alias(f"_n{i}"),
            F.count_if(is_all_digits(x)).alias(f"_d{i}"),
            F.count_if(x.isNotNull() & ~is_all_digits(x)).alias(f"_t{i}"),
        ]
    one = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").alias("numeric"),
                 F.col(f"_t{i}").alias("text"))
        for i, c in enumerate(columns)
    ]
    return one.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def coerce_numeric_text(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values split into a 64-bit integer part (all digits, fits) and a residual text part."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    as_int = to_integer_if_digits(column)
    return values.select(column, as_int.alias("as_integer"), F.when(as_int.isNull(), F.col(column)).alias("residual_text"))


def estimate_join_size(left: DataFrame, right: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Exact row counts of inner, left, right and full joins on ``key`` without running the join.

    Both sides are reduced to counts per key; the counts are matched with a full outer join
    of the two small count tables. Null keys never match unless ``null_safe`` is set.
    """
    lc = left.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_l"))
    rc = right.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_r"))
    cond = lc["_k"].eqNullSafe(rc["_k"]) if null_safe else lc["_k"] == rc["_k"]
    both = lc.join(rc, cond, "full_outer")
    matched = lc["_l"].isNotNull() & rc["_r"].isNotNull()
    sums = both.agg(
        F.coalesce(F.sum(F.when(matched, lc["_l"] * rc["_r"])), F.lit(0)).alias("inner"),
        F.coalesce(F.sum(F.when(~matched & lc["_l"].isNotNull(), lc["_l"])), F.lit(0)).alias("_left_only"),
        F.coalesce(F.sum(F.when(~matched & rc["_r"].isNotNull(), rc["_r"])), F.lit(0)).alias("_right_only"),
    )
    structs = [
        F.struct(F.lit("inner").alias("join_type"), F.col("inner").alias("rows")),
        F.struct(F.lit("left").alias("join_type"), (F.col("inner") + F.col("_left_only")).alias("rows")),
        F.struct(F.lit("right").alias("join_type"), (F.col("inner") + F.col("_right_only")).alias("rows")),
        F.struct(F.lit("full").alias("join_type"),
                 (F.col("inner") + F.col("_left_only") + F.col("_right_only")).alias("rows")),
    ]
    return sums.select(F.explode(F.array(*structs)).alias("e")).select(
        F.col("e.join_type").alias("join_type"), F.col("e.rows").cast("bigint").alias("rows")
    )


def timing_profile(responses: DataFrame, trial_min_ms: int = 5000, accuracy: int = 10000) -> DataFrame:
    """Statistics of response times to choose a rapid-guess cutoff.

    Timed rows are the distinct rows whose response is not the omission code (null counts)
    and whose time is known. Quartiles are approximate (rank error about 1/``accuracy``);
    counts, extremes and moments are exact. ``trial_recoded`` counts all distinct rows a
    cutoff of ``trial_min_ms`` would recode.
    """
    rows = responses.distinct()
    ms = F.col("milliseconds_used")
    timed = ~F.coalesce(F.col("raw_response") == F.lit("0"), F.lit(False)) & ms.isNotNull()
    t = F.when(timed, ms)
    q = F.percentile_approx(t, [0.25, 0.5, 0.75], accuracy)
    return rows.agg(
        F.count(t).alias("n"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("sd"),
        F.min(t).alias("min_ms"),
        q.alias("_q"),
        F.max(t).alias("max_ms"),
        F.count_if(timed & (ms <= F.lit(0))).alias("nonpositive"),
        F.count_if(ms <= F.lit(trial_min_ms)).alias("trial_recoded"),
    ).select(
        "n", "mean", "sd", "min_ms",
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("median"),
        F.col("_q")[2].cast("double").alias("q3"),
        "max_ms", "nonpositive", "trial_recoded",
    )
