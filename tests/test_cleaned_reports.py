"""Reports on cleaned responses: small made-up rows with results worked out by hand or in plain Python."""

from __future__ import annotations

import statistics
from collections import defaultdict
from datetime import datetime

import pytest

from examflow.operators import keys as K
from examflow.operators import reports as R
from examflow.operators import scoring as S
from examflow.plans.catalog import job

ROW = (
    "activity_id long, student_id long, template_name string, sequence_type string, timestamp_created timestamp_ntz, "
    "content_item_id long, content_item_name string, raw_response string, item_score double, attempted boolean, repeat boolean"
)
VERSIONS = "content_item_id long, content_item_name string, interaction_type_tag string, correct_answer string, max_points double"


def cleaned_rows(spark, rows, kind="test"):
    """Rows of (sitting, student, item number, answer, score); no answer means not attempted."""
    return spark.createDataFrame(
        [(a, s, "form", kind, datetime(2025, 1, a), i, f"item-{i}", r, x, r is not None, False) for a, s, i, r, x in rows], ROW
    )


def test_distractors_compare_choosers_by_the_rest_of_their_sitting(spark):
    rows = [(1, 1, 1, "1", 1.0), (1, 1, 2, "1", 1.0), (2, 2, 1, "2", 0.0), (2, 2, 2, None, None), (3, 3, 1, "2", 0.0)]
    points = spark.createDataFrame([(1, "Item-1", None, "1", 1.0), (2, "item-2", None, "1", 2.0)], VERSIONS)
    got = {(r.content_item_name, r.response): tuple(r)[2:] for r in R.distractor_analysis(cleaned_rows(spark, rows), points).collect()}
    assert got == {
        ("item-1", "1"): (1, pytest.approx(1 / 3), 1.0, 0.5, 0.0),
        ("item-1", "2"): (2, pytest.approx(2 / 3), 0.0, 0.0, 0.5),
        ("item-2", "1"): (1, 1.0, 1.0, 1.0, None),
    }


def test_reliability_equals_pairwise_covariances(spark):
    scores = {1: (1, 1, 0), 2: (0, 0, 0), 3: (1, 1, 1), 4: (1, 0, None)}
    rows = [(a, a, i, "1", float(x)) for a, xs in scores.items() for i, x in enumerate(xs) if x is not None]
    got = R.form_reliability(cleaned_rows(spark, rows)).first()
    by_item = defaultdict(dict)
    for a, _, i, _, x in rows:
        by_item[i][a] = x

    def cov(i, j):
        both = sorted(by_item[i].keys() & by_item[j].keys())
        return statistics.covariance([by_item[i][a] for a in both], [by_item[j][a] for a in both])

    own, total = sum(cov(i, i) for i in by_item), sum(cov(i, j) for i in by_item for j in by_item)
    alpha = 3 / 2 * (1 - own / total)
    assert (got.sittings, got["items"]) == (4, 3)
    assert got.alpha == pytest.approx(alpha) and got.sem == pytest.approx((total * (1 - alpha)) ** 0.5)


def test_reliability_of_odd_forms(spark):
    one_item = R.form_reliability(cleaned_rows(spark, [(1, 1, 1, "1", 1.0), (2, 2, 1, "2", 0.0)])).first()
    assert (one_item["items"], one_item.alpha, one_item.sem) == (1, None, None)
    assert R.form_reliability(cleaned_rows(spark, [(1, 1, 1, "1", 1.0)], "qbank")).count() == 0


def test_practice_banks_are_scored_in_order(spark):
    rows = [(2, 7, 1, "1", 1.0), (2, 7, 2, None, 1.0), (1, 7, 3, "1", 0.5), (3, 8, 4, None, None)]
    got = {r.activity_id: r for r in S.practice_bank_scores(cleaned_rows(spark, rows, "qbank")).collect()}
    assert [got[a].sitting_order for a in (1, 2, 3)] == [1, 2, 1]
    assert (got[2]["items"], got[2].attempted, got[2].raw_score, got[2].p_total, got[2].p_plus) == (2, 1, 1.0, 0.5, 1.0)
    assert (got[1].student_raw_score, got[1].student_attempted, got[1].bank_items) == (1.5, 2, 4)
    assert (got[1].student_p_total, got[1].student_p_plus) == (0.375, 0.75)
    assert (got[3].raw_score, got[3].p_plus, got[3].student_p_plus) == (0.0, None, None)


def test_answer_keys_beside_answers_with_full_credit(spark):
    versions = spark.createDataFrame(
        [(1, "A", "x", "b,a", 1.0), (1, "a", "x", None, None), (2, "b", "x", "1", 0.0), (3, "c", "x", " 0 ", 1.0)], VERSIONS
    )
    schema = "content_item_id long, content_item_name string, raw_response string, item_score double, student_id long, item_submitted_timestamp timestamp_ntz"
    day = datetime(2025, 1, 1)
    answers = [(1, "a", "2,1", 1.0, 5, day), (1, "A", "2,1", 1.0, 5, day), (1, "a", "3", 1.0, 6, None), (1, "a", "4", 0.5, 6, day),
               (1, "a", "0", 1.0, 6, day), (2, "b", "2", 0.0, 6, day), (3, "c", None, 1.0, 6, day)]
    got = sorted(tuple(r) for r in K.check_answer_keys(spark.createDataFrame(answers, schema), versions).collect())
    assert got == [
        (1, "a", "2,1", True, 1, day, day, True),
        (1, "a", "3", False, 1, None, None, True),
        (2, "b", "1", True, 0, None, None, False),
    ]


def test_sitting_rules_share_one_shuffle_of_each_table(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = job("drop_negative_timing")(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2
