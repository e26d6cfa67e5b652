"""Boundary cases of single operators on small rows built here.

All rows below are made up for the tests; ids, names and answers are invented.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from examflow.functions.conditions import is_deleted_sitting
from examflow.functions.text import canonical_response
from examflow.operators import extract as X
from examflow.operators import keys as K
from examflow.operators import profiling as T
from examflow.operators import reports as R
from examflow.operators import rules
from examflow.operators.working import surviving, with_tracking

T0 = datetime(2025, 1, 1, 9, 0, 0)


def _canon(spark, values, re_order=True):
    df = spark.createDataFrame([(v,) for v in values], "r string")
    return [r[0] for r in df.select(canonical_response("r", re_order).alias("c")).collect()]


def test_canonical_examples(spark):
    got = _canon(spark, ["B, a ,b", "c,a|B", "2,10,1", "j,b", "a,,b", "abc", None, "\ta ,\nB"])
    assert got == ["1,2", "1,3|2", "1,10,2", "10,2", ",1,2", "abc", None, "1,2"]
    assert _canon(spark, ["B, a ,b"], re_order=False) == ["2,1"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abAB12 ,|\t", max_size=12), min_size=1, max_size=5))
def test_canonical_is_idempotent(spark, values):
    once = _canon(spark, values)
    assert _canon(spark, once) == once


def test_item_status_thresholds(spark):
    df = spark.createDataFrame([(False, 100), (False, 101), (False, None), (True, None)], "s boolean, ms bigint")
    got = [r[0] for r in df.select(X.classify_item_status(F.col("s"), F.col("ms"))).collect()]
    assert got == ["not-reached", "omitted", "not-reached", "responded"]


def test_deleted_form_names(spark):
    df = spark.createDataFrame(
        [("exam1_d", "completed"), ("exam_d", "completed"), ("exam1_D", "completed"), ("exam", "reset")],
        "template_name string, status string",
    )
    assert [r[0] for r in df.select(is_deleted_sitting()).collect()] == [True, False, False, True]


def _rows(spark, rows):
    schema = (
        "activity_id bigint, student_id bigint, item_position int, content_item_id bigint, content_item_name string, "
        "item_status string, raw_response string, item_score double, milliseconds_used bigint, "
        "timestamp_created timestamp_ntz, tutor_mode boolean, sequence_type string, template_name string"
    )
    return with_tracking(spark.createDataFrame(rows, schema))


def test_recode_twice_keeps_originals(spark):
    df = _rows(spark, [(1, 1, 1, 10, "i", "responded", "2", 1.0, 4000, T0, False, "test", "f")])
    once = rules.recode_as_omitted(df, F.lit(True), 1)
    twice = rules.recode_as_omitted(once.withColumn("raw_response", F.lit("3")), F.lit(True), 2)
    r = twice.first()
    assert (r.original_response, r.original_score, r.raw_response, r.item_status, r.attempted) == ("2", 1.0, "0", "omitted", False)


def test_response_time_window(spark):
    times = [5000, 5001, 9000, 9001, None]
    df = _rows(spark, [(1, 1, i, 10 + i, f"i{i}", "responded", "1", 1.0, t, T0, False, "test", "f") for i, t in enumerate(times)])
    out = rules.omit_by_response_time(df, 1, min_ms=5000, max_ms=9000).orderBy("item_position").collect()
    assert [r.item_status for r in out] == ["omitted", "responded", "responded", "omitted", "responded"]


def test_tutor_mode(spark):
    df = _rows(spark, [(i, 1, 1, 10, "i", "responded", "1", 1.0, 6000, T0, t, "test", "f") for i, t in enumerate([True, False, None])])
    kept = surviving(rules.drop_tutor_mode(df, 1)).select("activity_id").collect()
    assert sorted(r[0] for r in kept) == [1, 2]


def test_low_completion_boundary(spark):
    def sitting(aid, attempted):
        return [
            (aid, aid, p, p, f"i{p}", "responded" if p <= attempted else "omitted", "1" if p <= attempted else "0", 1.0, 6000,
             T0, False, "test", "f")
            for p in range(1, 9)
        ]

    df = _rows(spark, sitting(1, 6) + sitting(2, 5))
    tm = spark.createDataFrame([("f", 8, 0.75, None)], "template_name string, num_questions int, response_threshold double, minutes_allowed int")
    out = surviving(rules.drop_low_completion(rules.attach_form_limits(df, tm, 1), 2))
    assert {r[0] for r in out.select("activity_id").distinct().collect()} == {1}


def _content(spark, rows):
    return spark.createDataFrame(
        rows,
        "source_system string, content_item_id bigint, content_item_name string, content_item_type string, "
        "interaction_type_tag string, count_choices int, correct_answer string, max_points double, last_modified timestamp_ntz",
    )


def test_superseded_versions(spark):
    content = _content(spark, [
        ("s", 1, "Q", "question", "multiple-choice", 4, "a", 1.0, datetime(2020, 1, 1)),
        ("s", 2, "q", "question", "multiple-choice", 4, "b", 1.0, datetime(2021, 1, 1)),
        ("s", 3, "Q", "question", "multiple-choice", 4, "b", 1.0, datetime(2022, 1, 1)),
    ])
    assert sorted(r.content_item_id for r in K.superseded_keys(content).collect()) == [1, 2]
    assert K.current_keys(content).first().content_item_id == 3


def test_item_statistics_example(spark):
    content = _content(spark, [("s", 7, "q", "question", "multiple-choice", 4, "a", 2.0, datetime(2020, 1, 1))])
    rows = [
        (1, 1, 1, 7, "q", "responded", "1", 2.0, 6000, T0, False, "test", "f"),
        (2, 2, 1, 7, "q", "responded", "2", 1.0, 6000, T0, False, "test", "f"),
        (3, 3, 1, 7, "q", "responded", "3", 0.0, 6000, T0, False, "test", "f"),
        (4, 4, 1, 7, "q", "omitted", "0", 0.0, 6000, T0, False, "test", "f"),
    ]
    df = _rows(spark, rows).withColumn("item_submitted_timestamp", F.lit(T0))
    r = R.item_statistics(df, content).first()
    assert (r.seen, r.attempted, r.mean_score, r.p_value) == (4, 3, 1.0, 0.5)


def test_sitting_report_example(spark):
    content = _content(spark, [
        ("s", i, f"i{i}", "question", "multiple-choice", 4, "a", float(i), datetime(2020, 1, 1)) for i in (1, 2, 3)
    ])
    rows = [
        (1, 1, 1, 1, "i1", "responded", "1", 1.0, 6000, T0, False, "test", "f"),
        (1, 1, 2, 2, "i2", "responded", "1", 1.0, 6000, T0, False, "test", "f"),
        (1, 1, 3, 3, "i3", "omitted", "0", None, 6000, T0, False, "test", "f"),
    ]
    df = _rows(spark, rows).withColumn("timestamp_completed", F.lit(T0))
    r = R.sitting_report(df, content).first()
    assert r.p_total == pytest.approx(2 / 6) and r.p_plus == pytest.approx(2 / 3)


def test_matrix_cells(spark):
    rows = [
        (1, 1, 1, 1, "a", "omitted", "0", 0.0, 6000, T0, False, "test", "f"),
        (1, 1, 2, 2, "b", "not-reached", None, None, None, T0, False, "test", "f"),
        (2, 2, 1, 3, "c", "responded", "1", 0.5, 7000, T0, False, "test", "f"),
    ]
    cells = {(r.student_id, r.content_item_name): r for r in R.response_matrices(_rows(spark, rows)).collect()}
    assert len(cells) == 6
    assert cells[(1, "a")].response_cell == "." and cells[(1, "a")].score_cell == "."
    assert cells[(1, "b")].score_cell == "-99" and cells[(1, "c")].ms_cell == "-99"
    assert (cells[(2, "c")].score_cell, cells[(2, "c")].ms_cell) == ("0.5", "7000")


def test_join_size_example(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    right = spark.createDataFrame([("a",), ("a",), ("a",), ("c",)], "k string")
    got = {r.join_type: r.rows for r in T.estimate_join_size(left, right, "k").collect()}
    assert got == {"inner": 6, "left": 7, "right": 7, "full": 8}
    real = {how: left.join(right, "k", how).count() for how in ("inner", "left", "right", "full")}
    assert got == real


def test_repeat_modes(spark):
    rows = [
        (1, 1, 1, 10, "q", "responded", "1", 1.0, 6000, datetime(2025, 1, 1), False, "test", "f"),
        (2, 1, 1, 10, "q", "responded", "1", 1.0, 6000, datetime(2025, 2, 1), False, "test", "f"),
    ]
    df = _rows(spark, rows)
    omit = rules.handle_repeat_items(df, 1, "omit").orderBy("activity_id").collect()
    assert [r.repeat for r in omit] == [False, True] and omit[1].raw_response == "0"
    assert surviving(rules.handle_repeat_items(df, 1, "remove")).count() == 1
    with pytest.raises(ValueError):
        rules.handle_repeat_items(df, 1, "skip")


def test_sitting_flags_keep_row_count(spark):
    from examflow.plans.cleaning import CleaningProfile, SideTables, attach_sitting_flags

    working = spark.createDataFrame(
        [(1, 1, 1, 100), (1, 1, 1, 101), (1, 1, 2, 100), (2, 2, 1, None), (3, 3, 1, 102)],
        "activity_id bigint, student_id bigint, item_position int, enrollment_id bigint",
    )
    cohorts = spark.createDataFrame([(101, "repeat"), (101, "repeat")], "enrollment_id bigint, cohort string")
    excluded = spark.createDataFrame([(2,)], "activity_id bigint")
    side = SideTables(test_map=None, cohorts=cohorts, excluded_sittings=excluded)
    sittings = working.select("activity_id", "student_id", "enrollment_id")
    for source in (None, sittings):
        out = attach_sitting_flags(working, side, CleaningProfile(cohorts=("repeat",)), source).collect()
        assert len(out) == 5
        flags = {(r.activity_id, r.item_position, r.enrollment_id): (r._cohort_repeat, r._excluded_sitting) for r in out}
        assert flags[(1, 1, 101)] == (True, None)
        assert flags[(1, 1, 100)] == (None, None)
        assert flags[(2, 1, None)] == (None, True)
        assert flags[(3, 1, 102)] == (None, None)


def test_item_discrimination_brute_force(spark):
    from statistics import correlation

    scores = {1: {"a": 1.0, "b": 1.0, "c": 1.0}, 2: {"a": 0.0, "b": 0.0, "c": 1.0}, 3: {"a": 1.0, "b": 0.0, "c": 1.0}}
    rows = [(s, s, p, 10 + p, n, "responded", "1", x, 6000, T0, False, "test", "f")
            for s, items in scores.items() for p, (n, x) in enumerate(items.items())]
    rows.append((4, 4, 0, 10, "a", "not-reached", None, None, None, T0, False, "test", "f"))
    out = {r.content_item_name: r for r in R.item_discrimination(_rows(spark, rows)).collect()}
    totals = {s: sum(v.values()) for s, v in scores.items()}
    for name in ("a", "b"):
        x = [scores[s][name] for s in scores]
        t = [totals[s] for s in scores]
        assert out[name].scored_rows == 3
        assert abs(out[name].item_total_r - correlation(x, t)) < 1e-12
        assert abs(out[name].item_rest_r - correlation(x, [a - b for a, b in zip(t, x)])) < 1e-12
    assert out["c"].item_total_r is None and out["c"].item_rest_r is None
