"""Properties of whole jobs on the smallest dataset: conservation, partition independence,
restartable streaming, writer round trips and plan shape."""

from __future__ import annotations

import os
import tempfile
from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff, spark_rows
from examflow.operators.prepare import derive_test_map
from examflow.operators.scoring import rank_within
from examflow.operators.working import working_responses
from examflow.plans import cleaning, cleaning_steps
from examflow.plans.catalog import job
from examflow.plans.oracles import oracle_queries
from examflow.sources.extracts import load_delimited_extracts
from examflow.sources.tables import MissingColumnError, Tables, read_table


@pytest.fixture(scope="module")
def cleaned(spark, sf0001):
    return cleaning.run_standard_cleaning(spark, sf0001)


def test_ledger_conserves_counts(cleaned):
    ledger = {r.step: r for r in cleaning.attrition_ledger(cleaned).collect()}
    steps = len(cleaned.steps)
    opening, closing = ledger[0], ledger[steps + 1]
    for col in ("sittings", "students", "item_names", "rows"):
        lost = sum(getattr(ledger[i], col) for i in range(1, steps + 1))
        assert getattr(opening, col) - lost == getattr(closing, col), col


def test_kept_plus_rejected_is_input(spark, sf0001, cleaned):
    t = Tables(spark, sf0001)
    assert cleaned.tagged.count() == cleaning.prepare_responses(t).count()
    rejected = cleaned.tagged.where(F.col("rejected_at").isNotNull()).count()
    assert cleaned.cleaned.count() + rejected == cleaned.tagged.count()


def test_rejects_only_for_dropping_steps(cleaned):
    kinds = {i: s.kind for i, s in enumerate(cleaned.steps, 1)}
    assert all(kinds[r.step] == cleaning.DROP for r in cleaning.rejects_log(cleaned).collect())


def test_omission_ledger_counts_grow(cleaned):
    for r in cleaning.omission_ledger(cleaned).collect():
        assert r.rows_after >= r.rows_before and r.rows_affected == r.rows_after - r.rows_before


@pytest.mark.parametrize("name", ["drop_students_with_deleted", "keep_first_administration", "handle_repeat_items", "response_matrices"])
def test_results_do_not_depend_on_partitioning(spark, sf0001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(job(name)(spark, sf0001))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = spark_rows(job(name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert diff(a, b) == ([], [])


def test_rank_within_matches_window(spark, sf001):
    sittings = Tables(spark, sf001).sittings.select("student_id", "activity_id", "timestamp_created").distinct()
    ours = rank_within(sittings, "student_id", ["timestamp_created", "activity_id"], "n", F.trunc("timestamp_created", "month"))
    plain = sittings.withColumn("n", F.row_number().over(Window.partitionBy("student_id").orderBy("timestamp_created", "activity_id")))
    assert diff(spark_rows(ours.select("activity_id", "n")), spark_rows(plain.select("activity_id", "n"))) == ([], [])


def test_test_map_median_is_exact(spark, sf001):
    t = Tables(spark, sf001)
    w = working_responses(t.responses, t.sittings)
    counts = (
        w.where(F.col("status").isin("completed", "4"))
        .groupBy("activity_id", "student_id", "template_name")
        .agg(F.count_distinct("content_item_name").alias("n"))
        .collect()
    )
    by_form: dict[str, list[int]] = {}
    for r in counts:
        by_form.setdefault(r.template_name, []).append(r.n)
    for r in derive_test_map(w).collect():
        assert r.median_items == pytest.approx(median(by_form[r.template_name]))


def test_delimited_extracts_and_missing_columns(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, sf0001)
    paths = {}
    for name, df in (("responses", t.responses), ("sittings", t.sittings), ("item_versions", t.item_versions)):
        paths[name] = os.path.join(scratch, name)
        df.write.option("header", True).option("sep", "\t").csv(paths[name])
    ex = load_delimited_extracts(spark, paths["responses"], paths["sittings"], paths["item_versions"])
    assert ex.responses.count() == job("load_extracts")(spark, sf0001).count()
    t.responses.drop("raw_response").write.parquet(os.path.join(scratch, "broken", "responses.parquet"))
    with pytest.raises(MissingColumnError):
        read_table(spark, os.path.join(scratch, "broken"), "responses")


@pytest.mark.parametrize("name", sorted(set(oracle_queries()) - {"stream_extract_responses"}))
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    plan = job(name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_windows_are_partitioned(spark, sf0001):
    plan = cleaning_steps.drop_duplicate_item_sittings(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
