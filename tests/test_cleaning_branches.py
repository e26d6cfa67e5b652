"""Each optional branch of the cleaning profile on its own, on rows made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from examflow.plans.cleaning import CleaningProfile, SideTables, clean_responses

COLUMNS = (
    "activity_id long, student_id long, timestamp_created timestamp_ntz, item_position int, content_item_id long, content_item_name string, "
    "section_title string, enrollment_id long, template_id long, template_name string, sequence_type string, status string, tutor_mode boolean, "
    "item_status string, raw_response string, item_score double, milliseconds_used long, item_section_position int, is_scored int"
)
# Sitting, student, day of January, position, item version, item name, section. Student 1 uses a practice bank, student 2 a fixed form.
ROWS = [
    (1, 1, 1, 1, 10, "a", "s1"),
    (1, 1, 1, 2, 20, "b", "s2"),
    (2, 1, 5, 1, 10, "a", "s1"),
    (3, 2, 9, 1, 11, "a", "s1"),
]

ALL_OFF = {
    "drop_students_with_deleted": False, "drop_duplicate_item_sittings": False, "drop_missing_enrollment": False,
    "drop_deleted_sittings": False, "drop_impossible_scores": False, "drop_negative_timing": False, "repeat_treatment": "ignore",
    "min_ms": None, "drop_tutor_mode": False, "drop_untimed": False, "keep_first_administration": False,
    "drop_missing_display_order": False, "qbank": True,
}
DAY_5 = datetime(2025, 1, 5)

# Name: changed options, side list as (field, schema, rows), removed and recoded rows as (sitting, position).
BRANCHES = {
    "nothing on": ({}, None, set(), set()),
    "sections outside the map": ({}, ("section_map", "section_name string", [("s1",)]), {(1, 2)}, set()),
    "too few attempts in a section": (
        {"qbank": False}, ("section_map", "section_name string, min_items int", [("s1", 1), ("s2", 1)]), {(2, 1), (3, 1)}, set(),
    ),
    "low share of a section": (
        {"qbank": False},
        ("section_map", "section_name string, num_questions int, response_threshold double", [("s1", 1, 1.0), ("s2", 2, 0.6)]),
        {(1, 1), (1, 2)}, set(),
    ),
    "versions before a date": ({}, ("version_cutoffs", "content_item_name string, cutoff_date timestamp_ntz", [("A", DAY_5)]), set(), {(1, 1)}),
    "versions after a date": (
        {"version_date_mode": "after"}, ("version_cutoffs", "content_item_name string, cutoff_date timestamp_ntz", [("A", DAY_5)]), set(), {(3, 1)},
    ),
    "listed versions": ({}, ("old_versions", "content_item_id long", [(11,), (11,)]), set(), {(3, 1)}),
    "field-test items": ({"drop_field_test_items": True}, ("field_test_names", "content_item_name string", [("B",)]), {(1, 2)}, set()),
    "excluded sittings": ({}, ("excluded_sittings", "activity_id long", [(2,), (2,)]), {(2, 1)}, set()),
    "repeats removed": ({"repeat_treatment": "remove"}, None, {(2, 1)}, set()),
    "repeats recoded": ({"repeat_treatment": "omit"}, None, set(), {(2, 1)}),
    "few attempts in a bank": ({"min_items_per_sitting": 2}, None, {(2, 1)}, set()),
    "own condition": ({"extra_recodes": (("second item", F.col),)}, None, set(), {(1, 2)}),
}


@pytest.mark.parametrize("name", BRANCHES)
def test_branch(spark, name):
    options, side, removed, recoded = BRANCHES[name]
    if "extra_recodes" in options:  # a column needs the running session
        options = {"extra_recodes": (("second item", F.col("item_position") == 2),)}
    rest = ("completed", False, "responded", "1", 1.0, 9000, 1, 1)
    rows = [
        (a, s, datetime(2025, 1, d), p, i, n, t, 5, 1, "form", "qbank" if s == 1 else "test", *rest) for a, s, d, p, i, n, t in ROWS
    ]
    working = spark.createDataFrame(rows, COLUMNS)
    lists = SideTables(**{side[0]: spark.createDataFrame(side[2], side[1])}) if side else SideTables()
    tagged = clean_responses(working, lists, CleaningProfile(**{**ALL_OFF, **options}), materialise=False).tagged.collect()
    assert len(tagged) == len(ROWS)
    assert {(r.activity_id, r.item_position) for r in tagged if r.rejected_at is not None} == removed
    assert {(r.activity_id, r.item_position) for r in tagged if r.omitted_at is not None} == recoded
    assert all((r.raw_response, r.item_score, r.original_response) == ("0", 0.0, "1") for r in tagged if r.omitted_at is not None)
