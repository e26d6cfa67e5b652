"""Rules on large response tables: rows are not gathered by the few sections or forms, nor sorted for a join."""

from __future__ import annotations

import re

import pytest

from examflow.operators import rules
from examflow.operators.working import with_tracking, working_responses
from examflow.plans.cleaning_steps import section_map
from examflow.sources.schemas import RESPONSES, SITTINGS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def working(spark):
    return with_tracking(working_responses(spark.createDataFrame([], RESPONSES), spark.createDataFrame([], SITTINGS)))


@pytest.mark.parametrize("rule", [rules.keep_mapped_sections, rules.drop_low_section_count, rules.drop_low_section_rate])
def test_section_rules_do_not_shuffle_by_section(spark, working, rule):
    assert not re.search(r"hashpartitioning\(section_title", plan(rule(working, section_map(spark), 1)))


def test_form_limits_do_not_shuffle_by_form(spark, working):
    forms = spark.createDataFrame([("Form A", 5, 0.75, 60)], "template_name string, num_questions int, response_threshold double, minutes_allowed int")
    assert "hashpartitioning(template_name#" not in plan(rules.attach_form_limits(working, forms, 1)).split("BroadcastExchange")[0]


def test_responses_are_sorted_once_for_slow_sections(working):
    found = plan(rules.drop_slow_section_sittings(working, 1, 30))
    assert "SortMergeJoin" not in found and len(re.findall(r"\bSort \[", found)) == 1


def test_repeated_items_are_found_in_one_shuffle(working):
    found = plan(rules.handle_repeat_items(working, 1))
    assert "Join" not in found.replace("ShuffledHashJoin", "", 1) and found.count("hashpartitioning(student_id") == 1
