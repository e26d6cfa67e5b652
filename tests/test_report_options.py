"""Options of keys and reports, and the one-pass event extract. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from examflow.operators import keys as K
from examflow.operators import reports as R

ANSWERS = "student_id long, content_item_id long, content_item_name string, raw_response string, item_score double, item_submitted_timestamp timestamp_ntz"
VERSIONS = (
    "content_item_id long, content_item_name string, interaction_type_tag string, correct_answer string, max_points double, "
    "count_choices int, last_modified timestamp_ntz"
)
WORKING = (
    "activity_id long, student_id long, template_name string, item_position int, content_item_id long, content_item_name string, raw_response string, "
    "item_status string, item_score double, milliseconds_used long, timestamp_created timestamp_ntz, item_submitted_timestamp timestamp_ntz, repeat boolean"
)


def day(n):
    return datetime(2025, 1, n)


@pytest.fixture(scope="module")
def versions(spark):
    rows = [(1, "A", "x", "1", 1.0, 4, day(1)), (2, "a", "x", "2", 2.0, 4, day(2)), (3, "b", "x", "1", 1.0, 5, day(1)), (3, "b", "y", "3", 1.0, 5, day(1))]
    return spark.createDataFrame(rows, VERSIONS)


@pytest.fixture(scope="module")
def answers(spark):
    rows = [
        (1, 1, "a", "1", 1.0, day(3)), (2, 1, "A", "1", 1.0, day(4)), (3, 2, "a", "2", 2.0, day(5)), (4, 2, "a", "4", 1.0, day(6)),
        (5, 3, "b", "1", 1.0, day(3)), (6, 3, "b", "0", 1.0, day(9)), (7, 3, "b", None, 1.0, day(9)), (8, 3, "b", " ", 1.0, day(9)),
        (9, 3, "b", "5", 0.0, day(9)),
    ]
    return spark.createDataFrame(rows, ANSWERS)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_observed_keys_of_names_conflict_when_several_answers_scored(answers, versions):
    got = K.resolve_keys(versions, answers, observed=True)
    assert rows_of(got.keys) == [("a", "4", True), ("b", "1", False)]
    assert rows_of(got.conflicting_pairs) == [("a", "1", True), ("a", "4", True)]
    assert rows_of(got.conflict_summary) == [("a", "1", 2, day(3), day(4)), ("a", "4", 1, day(6), day(6))]


def test_keys_by_item_id(answers, versions):
    declared = K.resolve_keys(versions, answers, by="content_item_id")
    assert rows_of(declared.keys) == [(1, "1", False), (2, "2", False), (3, "1", True), (3, "3", True)]
    assert {r[0] for r in rows_of(declared.conflict_summary.where("response = '1'"))} == {3}
    observed = K.resolve_keys(versions, answers, observed=True, by="content_item_id")
    assert rows_of(observed.keys) == [(1, "1", False), (2, "4", False), (3, "1", False)]
    assert observed.conflicting_pairs.count() == observed.conflict_summary.count() == 0


def test_full_credit_takes_the_maximum_of_each_version(answers, versions):
    got = K.resolve_keys(versions, answers, observed=True, by="content_item_id", full_credit=True)
    assert rows_of(got.keys) == [(1, "1", False), (2, "2", False), (3, "1", False)]


@pytest.fixture(scope="module")
def working(spark):
    rows = [
        (1, 7, "f2", 1, 1, "a", "1", "responded", 1.0, 50, day(1), day(1), False),
        (1, 7, "f2", 2, 3, "b", "2", "responded", 0.0, 0, day(1), day(1), False),
        (2, 7, "f1", 9, 3, "b", "1", "responded", 1.0, 70, day(2), day(2), True),
        (2, 7, "f1", 1, 4, "c", None, "not-reached", None, None, day(2), None, False),
        (3, 8, "f1", 1, 4, "c", "1", "responded", 1.0, 90, day(2), day(2), False),
    ]
    return spark.createDataFrame(rows, WORKING)


def test_matrix_columns_and_untimed_rows(working):
    assert R.matrix_columns(working) == ["a", "b", "c"]
    assert R.matrix_columns(working, by_position=True) == ["c", "a", "b"]
    cells = R.response_matrices(working, timed_only=True)
    wide = R.response_matrix_wide(cells, "score_cell", ["c", "a", "never-met"])
    assert wide.columns == ["student_id", "c", "a", "never-met"]
    assert rows_of(wide) == [(7, "-99", "1", "-99"), (8, "1", "-99", "-99")]
    assert cells.where("content_item_name = 'b'").count() == 0
    assert R.response_matrices(working).where("content_item_name = 'b' AND score_cell = '0'").count() == 1


def test_bank_panel_length_is_what_was_delivered(working, versions):
    got = {r.student_id: (r.panel_length, r.forms_taken) for r in R.student_report(working, versions, None).collect()}
    assert got == {7: (4, 2), 8: (1, 1)}


def test_items_outside_the_catalogue_stay_only_for_fixed_forms(spark, working, versions):
    responses = working.select("student_id", "content_item_id", "content_item_name", "raw_response", "item_score", "item_submitted_timestamp")
    fixed = R.item_form_statistics(working, responses, versions)
    assert {(r.content_item_name, r.tags, r.count_choices) for r in fixed.collect()} == {("a", "x", 4), ("b", "x,y", 5), ("c", None, None)}
    bank = R.item_form_statistics(working, responses, versions, bank=True)
    assert {r.content_item_name for r in bank.collect()} == {"a", "b"}
