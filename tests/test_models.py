"""Fitted models against their own laws, plain searches and planted values. Hand-made rows are made up for the test."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest

from examflow.operators import calibration, stability
from examflow.plans import cleaning

CLEANED = (
    "student_id long, activity_id long, enrollment_id long, template_name string, sequence_type string, timestamp_created timestamp_ntz, "
    "content_item_id long, content_item_name string, item_score double, attempted boolean, repeat boolean"
)


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    """Cleaned rows with their items' points, as the models read them."""
    return cleaning.run_standard_cleaning(spark, sf001, materialise=False).cleaned.cache()


def content(spark, names, points=1.0):
    rows = [(i, name, points) for i, name in enumerate(names)]
    return spark.createDataFrame(rows, "content_item_id long, content_item_name string, max_points double")


def test_calibration_of_nothing_and_of_one_answer(spark):
    rows = [(1, 1, 1, "f", "test", datetime(2025, 1, 1), 0, "a", None, True, False), (1, 1, 1, "f", "test", datetime(2025, 1, 1), 0, "a", 1.0, False, False)]
    frame = spark.createDataFrame(rows, CLEANED)
    assert calibration.calibrate_items(frame.limit(0), content(spark, ["a"])).collect() == []
    only = calibration.calibrate_items(frame, content(spark, ["a"])).first()
    # By symmetry t = -d, so d = 1 / (1 + exp(2 d)).
    d = (only.difficulty - 500) / 100
    assert (only.attempts, only.full_scores) == (1, 0) and d == pytest.approx(1 / (1 + math.exp(2 * d)), abs=1e-9)


def test_equating_finds_planted_shifts_and_unlinked_forms(spark):
    rng = np.random.default_rng(4)
    levels, shifts = rng.uniform(0.3, 0.6, 12), {"a": 0.1, "b": -0.05, "c": 0.02, "z": 0.2}
    items = {"a": range(0, 5), "b": range(4, 8), "c": range(7, 10), "z": range(10, 12)}
    rows = [
        (s, s, 1, form, "test", datetime(2025, 1, 1), i, f"i{i}", float(levels[i] + shifts[form]), True, False)
        for form, own in items.items() for s in range(3) for i in own
    ]
    rows.append((1, 1, 1, "bank", "qbank", datetime(2025, 1, 1), 0, "i0", 1.0, True, False))
    found = {r.template_name: r for r in calibration.equate_forms(spark.createDataFrame(rows, CLEANED), content(spark, [f"i{i}" for i in range(12)])).collect()}
    assert {f: (r.n, r.linked_group, r.shared_items) for f, r in found.items()} == {"a": (15, "a", 1), "b": (12, "a", 2), "c": (9, "a", 1), "z": (6, "z", 0)}
    middle = (15 * 0.1 - 12 * 0.05 + 9 * 0.02) / 36
    for form in "abc":
        assert found[form].mean_share - found[form].equated_share == pytest.approx(shifts[form] - middle, abs=1e-12)
    assert found["z"].mean_share == pytest.approx(found["z"].equated_share)


def responses(spark, rows):
    """Response rows of (student, item, response, score, milliseconds, submitted)."""
    return spark.createDataFrame(
        rows, "student_id long, content_item_name string, raw_response string, item_score double, milliseconds_used long, item_submitted_timestamp timestamp_ntz"
    )


def test_drift_ignores_equal_results(spark):
    rows = [(s, s, 1, "f", "test", datetime(2025, 1, 6) + timedelta(weeks=s), 0, "a", 1.0, True, False) for s in range(4)]
    r = stability.find_item_drift(spark.createDataFrame(rows, CLEANED), content(spark, ["a"])).first()
    assert (r.n, str(r.change_week), r.n_before, r.explained) == (4, "2025-01-13", 1, None)
