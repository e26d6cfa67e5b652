"""Dataset jobs for scores, reports, audits and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.operators import audit as A
from examflow.operators import profiling as T
from examflow.operators import reports as R
from examflow.operators import rules
from examflow.operators import scoring as S
from examflow.operators.working import ROW_COLUMNS, surviving, with_tracking, working_responses
from examflow.plans.cleaning_steps import completion_checked
from examflow.sources.tables import Tables

# Rapid-guess cutoff of the standard profile: answers in five seconds or less are voided.
RAPID_GUESS_MS = 5000

CORRELATED_COLUMNS = ["milliseconds_used", "item_score", "item_position", "milliseconds_review_total"]
BISERIAL_TARGET = "scored_response"
BISERIAL_FEATURES = ["milliseconds_used", "item_position", "milliseconds_review_total", "item_score"]
PROFILED_TEXT_COLUMNS = [
    "source_system", "section_title", "content_item_name", "interaction_type", "raw_response", "item_status", "field_test",
]
AUDITED_ITEM_NAMES = ["anchor-calib-001", "cj-00000", "stem-00011", "no-such-item"]


def _working(spark: SparkSession, base_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, base_dir)
    return t, working_responses(t.responses, t.sittings)


def rapid_guess_and_completion(working: DataFrame, min_ms: int = RAPID_GUESS_MS) -> DataFrame:
    """Void rapid guesses, then remove sittings that attempted under the form threshold.

    Form lengths come from the data (the most items any completed sitting of the form
    delivered), and sittings on forms without such a length go too.
    """
    recoded = rules.omit_by_response_time(with_tracking(working), 1, min_ms=min_ms)
    return surviving(completion_checked(recoded, step=2))


def item_difficulty_after_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """How hard is each item once rapid guesses are voided and low-completion sittings removed?"""
    t, w = _working(spark, base_dir)
    return R.item_difficulty(rapid_guess_and_completion(w), t.item_versions)


def item_discrimination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Item-total and item-rest correlations per item, on the same cleaned rows as the difficulty report."""
    _, w = _working(spark, base_dir)
    return R.item_discrimination(rapid_guess_and_completion(w))


def sitting_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return S.sitting_scores(w, t.form_specs)


def section_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return S.section_scores(w)


def student_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return S.student_scores(w)


def sitting_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.sitting_order(Tables(spark, base_dir).sittings)


def response_matrices(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return R.response_matrices(w)


def item_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return R.item_statistics(w, t.item_versions)


def item_form_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return R.item_form_statistics(w, t.responses)


def sitting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return R.sitting_report(w, t.item_versions)


def student_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return R.student_report(w, t.item_versions, t.form_specs)


def student_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return R.student_item_counts(w)


def audit_no_response(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return A.audit_no_response(w)


def audit_status_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return A.audit_status_consistency(A.without_silent_students(w)).select(*ROW_COLUMNS, "violation")


def audit_item_list(spark: SparkSession, base_dir: str, names: list[str] = AUDITED_ITEM_NAMES) -> DataFrame:
    requested = spark.createDataFrame([(n,) for n in names], "requested_name string")
    return A.audit_item_list(Tables(spark, base_dir).item_versions, requested)


def audit_item_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return A.audit_item_versions(w, t.item_versions)


def audit_item_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.audit_item_metadata(Tables(spark, base_dir).item_versions)


def audit_sample_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return A.audit_sample_sizes(w, rapid_guess_and_completion(w))


def score_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return A.score_frequencies(w)


def response_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return A.response_frequencies(w)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.correlation_matrix(Tables(spark, base_dir).responses, CORRELATED_COLUMNS)


def point_biserial(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.point_biserial(Tables(spark, base_dir).responses, BISERIAL_TARGET, BISERIAL_FEATURES)


def profile_value_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.profile_value_types(Tables(spark, base_dir).responses, PROFILED_TEXT_COLUMNS)


def coerce_numeric_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.coerce_numeric_text(Tables(spark, base_dir).responses, "raw_response")


def estimate_join_size(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return T.estimate_join_size(t.responses, t.item_versions, "content_item_id")


def timing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.timing_profile(Tables(spark, base_dir).responses, RAPID_GUESS_MS)
