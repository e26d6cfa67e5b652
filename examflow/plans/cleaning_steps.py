"""Dataset jobs that run one cleaning rule alone over the working responses.

Each function takes a Spark session and the folder holding the tables and returns the
surviving (or recoded) working rows, so a rule can be inspected in isolation before it is
used in a profile. Rule parameters are keyword arguments with the defaults of the
standard analysis profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators import rules
from examflow.operators.extract import enrollment_cohorts
from examflow.operators.keys import current_keys, lowered_content, superseded_keys
from examflow.operators.prepare import derive_test_map
from examflow.operators.working import RECODED_COLUMNS, ROW_COLUMNS, surviving, with_tracking, working_responses
from examflow.sources.tables import Tables

STEP = 1

# The standard section map of the two-section forms: name, length, threshold, minimum attempts.
SECTION_MAP_ROWS = [("Section 1", 5, 0.6, 4), ("Section 2", 5, 0.6, 3)]


def section_map(spark: SparkSession, rows: list[tuple] = SECTION_MAP_ROWS) -> DataFrame:
    return spark.createDataFrame(
        rows, "section_name string, num_questions int, response_threshold double, min_items int"
    )


def _working(spark: SparkSession, base_dir: str) -> tuple[Tables, DataFrame]:
    t = Tables(spark, base_dir)
    return t, with_tracking(working_responses(t.responses, t.sittings))


def _kept(df: DataFrame) -> DataFrame:
    return surviving(df).select(*ROW_COLUMNS)


def _recoded(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return df.select(*RECODED_COLUMNS, *extra)


def keep_mapped_sections(spark: SparkSession, base_dir: str, sections: list[tuple] = SECTION_MAP_ROWS) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.keep_mapped_sections(w, section_map(spark, sections), STEP))


def drop_students_with_deleted(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_students_with_deleted(w, STEP))


def drop_duplicate_item_sittings(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_duplicate_item_sittings(w, STEP))


def drop_missing_enrollment(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_missing_enrollment(w, STEP))


def drop_deleted_sittings(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_deleted_sittings(w, STEP))


def drop_impossible_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_impossible_scores(w, STEP))


def drop_negative_timing(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_negative_timing(w, STEP))


def drop_too_many_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    attached = rules.attach_form_limits(w, t.form_specs, STEP)
    return _kept(rules.drop_too_many_items(attached, STEP + 1))


def drop_over_time_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    attached = rules.attach_form_limits(w, t.form_specs, STEP)
    return _kept(rules.drop_over_time_limit(attached, STEP + 1))


def drop_staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_staged_rows(w, STEP))


def field_test_names(item_versions: DataFrame, item_tag_links: DataFrame, tag_name: str = "fieldtest") -> DataFrame:
    """Lower-cased names of item versions tagged as field test."""
    tagged = item_tag_links.where(F.col("tag_name") == F.lit(tag_name)).select(F.col("item_id").alias("content_item_id"))
    return lowered_content(item_versions).join(tagged, "content_item_id", "left_semi").select("content_item_name").distinct()


def drop_field_test_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    names = field_test_names(t.item_versions, t.item_tag_links)
    return _kept(rules.drop_field_test_items(w, names, STEP))


def recode_as_omitted(spark: SparkSession, base_dir: str, over_ms: int = 600000) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _recoded(rules.recode_as_omitted(w, F.col("milliseconds_used") > F.lit(over_ms), STEP))


def version_change_cutoffs(item_versions: DataFrame) -> DataFrame:
    """For names with two or more versions, the modification date of the current version."""
    content = lowered_content(item_versions)
    multi = (
        content.groupBy("content_item_name")
        .agg(F.count_distinct("content_item_id").alias("_versions"))
        .where(F.col("_versions") >= 2)
    )
    return (
        current_keys(item_versions)
        .join(multi, "content_item_name", "left_semi")
        .select("content_item_name", F.col("last_modified").alias("cutoff_date"))
    )


def omit_by_version_date(spark: SparkSession, base_dir: str, mode: str = "before") -> DataFrame:
    t, w = _working(spark, base_dir)
    return _recoded(rules.omit_by_version_date(w, version_change_cutoffs(t.item_versions), STEP, mode=mode))


def old_versions(item_versions: DataFrame) -> DataFrame:
    """Every item version that is not the current version of its name."""
    current = current_keys(item_versions).select("content_item_name", F.col("content_item_id").alias("_current_id"))
    return (
        lowered_content(item_versions)
        .join(current, "content_item_name", "left")
        .where(F.col("_current_id").isNull() | (F.col("content_item_id") != F.col("_current_id")))
        .select("content_item_id")
        .distinct()
    )


def omit_by_version_list(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return _recoded(rules.omit_by_version_list(w, old_versions(t.item_versions), STEP))


def omit_superseded_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return _recoded(rules.omit_superseded_keys(w, superseded_keys(t.item_versions), STEP))


def handle_repeat_items(spark: SparkSession, base_dir: str, mode: str = "omit") -> DataFrame:
    _, w = _working(spark, base_dir)
    return _recoded(surviving(rules.handle_repeat_items(w, STEP, mode=mode)), ("repeat",))


def omit_by_response_time(spark: SparkSession, base_dir: str, min_ms: int = 5000) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _recoded(rules.omit_by_response_time(w, STEP, min_ms=min_ms))


def drop_enrollment_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    t, w = _working(spark, base_dir)
    return _kept(rules.drop_enrollment_cohort(w, enrollment_cohorts(t.purchases, t.products), STEP))


def drop_tutor_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_tutor_mode(w, STEP))


def drop_untimed(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_untimed(w, STEP))


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_incomplete(w, STEP))


def drop_slow_item_sittings(spark: SparkSession, base_dir: str, minutes: float = 10) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_slow_item_sittings(w, STEP, minutes))


def drop_slow_section_sittings(spark: SparkSession, base_dir: str, minutes: float = 30) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_slow_section_sittings(w, STEP, minutes))


def drop_slow_sittings(spark: SparkSession, base_dir: str, minutes: float = 60) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_slow_sittings(w, STEP, minutes))


def drop_low_attempt_count(spark: SparkSession, base_dir: str, min_items: int = 5) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_low_attempt_count(w, STEP, min_items))


def drop_low_section_count(spark: SparkSession, base_dir: str, sections: list[tuple] = SECTION_MAP_ROWS) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_low_section_count(w, section_map(spark, sections), STEP))


def drop_low_section_rate(spark: SparkSession, base_dir: str, sections: list[tuple] = SECTION_MAP_ROWS) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_low_section_rate(w, section_map(spark, sections), STEP))


def completion_checked(working: DataFrame, step: int = STEP) -> DataFrame:
    """Working rows with the low-completion rule applied against form lengths derived from the data."""
    attached = rules.attach_form_limits(working, derive_test_map(working), step)
    return rules.drop_low_completion(attached, step + 1)


def drop_low_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(completion_checked(w))


def drop_unscored_items(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_unscored_items(w, STEP))


def drop_listed_sittings(spark: SparkSession, base_dir: str, history_db_id: int = 100) -> DataFrame:
    """Sittings exported from the given history database are on the exclusion list."""
    t, w = _working(spark, base_dir)
    excluded = t.sittings.where(F.col("history_db_id") == F.lit(history_db_id)).select("activity_id")
    return _kept(rules.drop_listed_sittings(w, excluded, STEP))


def keep_first_administration(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.keep_first_administration(w, STEP))


def drop_missing_display_order(spark: SparkSession, base_dir: str) -> DataFrame:
    _, w = _working(spark, base_dir)
    return _kept(rules.drop_missing_display_order(w, STEP))
