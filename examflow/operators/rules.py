"""Cleaning rules.

Each rule takes a tracked working frame (see :mod:`examflow.operators.working`) and the
index of its step, and marks the rows it removes in ``rejected_at`` or recodes them as
omissions. Rules only look at rows that earlier steps left alive, so a list of rules
applied in order behaves exactly like filtering after each one.

Three shapes cover nearly every rule: a row drop, a group drop (one offending row removes
its whole sitting or student), and a recode (the row stays and becomes an omission).

Section and form maps hold one row per section or form, and most responses share a few of
them. They are broadcast: a shuffle by section or form would put most rows into a few tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.conditions import NOT_REACHED, OMITTED, is_bank_sitting, is_completed, is_deleted_sitting
from examflow.operators.working import (
    OMITTED_AT,
    REJECTED_AT,
    SITTING_KEY,
    alive,
    recode_rows,
    reject_rows,
    reject_sittings,
    reject_sittings_in,
    reject_students,
    sitting_count,
    sitting_sum,
    with_tracking,
)

MS_PER_MINUTE = 60000.0

REPEAT_MODES = ("omit", "remove", "ignore")


# --- Disqualifiers -------------------------------------------------------------------------


def keep_mapped_sections(df: DataFrame, section_map: DataFrame, step: int) -> DataFrame:
    """Keep rows whose section title is a ``section_name`` of the section map; null titles go."""
    names = section_map.select(F.col("section_name").alias("_mapped_section")).distinct()
    joined = df.join(F.broadcast(names), df["section_title"] == names["_mapped_section"], "left")
    return reject_rows(joined, F.col("_mapped_section").isNull(), step).drop("_mapped_section")


def drop_students_with_deleted(df: DataFrame, step: int) -> DataFrame:
    """Remove every row of a student who has a reset sitting or a sitting on a deleted form."""
    return reject_students(df, is_deleted_sitting(), step)


def drop_duplicate_item_sittings(df: DataFrame, step: int) -> DataFrame:
    """Remove sittings in which one item name occurs twice, ignoring staged rows (item id -1)."""
    counted = F.col("content_item_id") != F.lit(-1)
    per_name = Window.partitionBy(*SITTING_KEY, "content_item_name")
    dup = F.count(F.when(alive() & counted, F.lit(1))).over(per_name) >= 2
    marked = df.withColumn("_dup_name", dup & counted)
    return reject_sittings(marked, F.col("_dup_name"), step).drop("_dup_name")


def drop_missing_enrollment(df: DataFrame, step: int) -> DataFrame:
    """Remove rows whose sitting has no enrollment (null or 0)."""
    e = F.col("enrollment_id")
    return reject_rows(df, e.isNull() | (e == F.lit(0)), step)


def drop_deleted_sittings(df: DataFrame, step: int) -> DataFrame:
    """Remove reset sittings and sittings on deleted forms, keeping the student's other sittings."""
    return reject_rows(df, is_deleted_sitting(), step)


def drop_impossible_scores(df: DataFrame, step: int) -> DataFrame:
    """Remove sittings where an item scored exactly 1 with a null or omitted response."""
    r = F.col("raw_response")
    cond = (F.col("item_score") == F.lit(1.0)) & (r.isNull() | (r == F.lit("0")))
    return reject_sittings(df, cond, step)


def drop_negative_timing(df: DataFrame, step: int) -> DataFrame:
    """Remove sittings with a negative item time; null times do not count."""
    return reject_sittings(df, F.col("milliseconds_used") < F.lit(0), step)


def attach_form_limits(df: DataFrame, test_map: DataFrame, step: int) -> DataFrame:
    """Attach each form's length, response threshold and time limit, and the sitting's item count.

    Rows on a form missing from the map are removed at this step. The item count is the
    number of live rows of the sitting now; later steps do not refresh it.
    """
    limits = test_map.groupBy("template_name").agg(
        F.max("num_questions").alias("num_questions"),
        F.max("response_threshold").alias("response_threshold"),
        F.max("minutes_allowed").alias("minutes_allowed"),
        F.lit(True).alias("_mapped_form"),
    )
    base = df.drop(*[c for c in ("num_questions", "response_threshold", "minutes_allowed", "sitting_items") if c in df.columns])
    joined = base.join(F.broadcast(limits), "template_name", "left")
    marked = reject_rows(joined, F.col("_mapped_form").isNull(), step).drop("_mapped_form")
    return marked.withColumn("sitting_items", sitting_count())


def drop_too_many_items(df: DataFrame, step: int) -> DataFrame:
    """Remove fixed-form sittings that delivered more items than the form holds (needs form limits)."""
    cond = ~is_bank_sitting() & (F.col("sitting_items") > F.col("num_questions"))
    return reject_rows(df, cond, step)


def drop_over_time_limit(df: DataFrame, step: int) -> DataFrame:
    """Remove fixed-form sittings whose summed item minutes exceed the form's limit; a null limit never drops."""
    minutes = sitting_sum(F.col("milliseconds_used")) / F.lit(MS_PER_MINUTE)
    cond = ~is_bank_sitting() & (minutes > F.col("minutes_allowed"))
    return reject_rows(df, cond, step)


def drop_staged_rows(df: DataFrame, step: int) -> DataFrame:
    """Remove staged response rows, marked by item id -1."""
    return reject_rows(df, F.col("content_item_id") == F.lit(-1), step)


def drop_field_test_items(df: DataFrame, field_test_names: DataFrame, step: int) -> DataFrame:
    """Remove rows of items whose (lower-cased) name is on the field-test list, whatever version."""
    names = field_test_names.select(F.lower("content_item_name").alias("_ft_name")).distinct()
    joined = df.join(names, df["content_item_name"] == names["_ft_name"], "left")
    return reject_rows(joined, F.col("_ft_name").isNotNull(), step).drop("_ft_name")


# --- Recodes -------------------------------------------------------------------------------


def recode_as_omitted(df: DataFrame, condition: Column, step: int = 0) -> DataFrame:
    """Turn rows meeting ``condition`` into omissions, keeping the first original response and score."""
    return recode_rows(with_tracking(df), condition, step)


def omit_by_version_date(
    df: DataFrame, cutoffs: DataFrame, step: int, mode: str = "before", by: str = "content_item_name"
) -> DataFrame:
    """Recode rows of changed items by sitting creation date against the item's cutoff.

    ``cutoffs`` holds ``by`` (item name or id) and ``cutoff_date``. With ``before``, rows of
    sittings created strictly before the cutoff are recoded (the latest cutoff of an item
    applies); with ``after``, rows created strictly after it (the earliest applies).
    """
    if mode not in ("before", "after"):
        raise ValueError(f"mode must be 'before' or 'after', not {mode!r}")
    key = F.lower(by) if by == "content_item_name" else F.col(by)
    pick = F.max if mode == "before" else F.min
    cut = cutoffs.groupBy(key.alias("_cut_key")).agg(pick("cutoff_date").alias("_cutoff"))
    joined = df.join(cut, df[by] == cut["_cut_key"], "left").drop("_cut_key")
    created = F.col("timestamp_created")
    cond = created < F.col("_cutoff") if mode == "before" else created > F.col("_cutoff")
    return recode_rows(with_tracking(joined), cond, step).drop("_cutoff")


def omit_by_version_list(df: DataFrame, version_ids: DataFrame, step: int) -> DataFrame:
    """Recode rows whose item version (``content_item_id``) is listed."""
    ids = version_ids.select(F.col("content_item_id").alias("_listed_id")).distinct()
    joined = df.join(ids, df["content_item_id"] == ids["_listed_id"], "left")
    return recode_rows(with_tracking(joined), F.col("_listed_id").isNotNull(), step).drop("_listed_id")


def omit_superseded_keys(df: DataFrame, superseded: DataFrame, step: int) -> DataFrame:
    """Recode every row answering a superseded version of an item whose key changed."""
    return omit_by_version_list(df, superseded, step)


# Row values that break ties between exposures at the same time, sitting and position.
REPEAT_TIE_COLUMNS = (
    "item_status", "raw_response", "item_score", "milliseconds_used", "item_submitted_timestamp",
    "section_title", "item_section_position", "is_scored", "scored_response", "interaction_type",
    "field_test", "is_reviewed", "milliseconds_review_total", "milliseconds_review_explanation",
    "source_system", "history_db_id", "content_item_name",
)


def handle_repeat_items(df: DataFrame, step: int, mode: str = "omit") -> DataFrame:
    """Treat a student's later exposures to an item version already seen in an earlier sitting.

    Exposures of one (student, item version) are ordered by sitting creation time, sitting
    id and position, then by the remaining row values so that exactly one exposure is first.
    ``omit`` recodes the later ones and flags them with ``repeat``; ``remove`` drops them;
    ``ignore`` leaves everything as it is. The rows are ranked in one shuffle by (student,
    item version), a key that spreads even the most active student over many tasks.
    """
    if mode not in REPEAT_MODES:
        raise ValueError(f"repeat mode must be one of {REPEAT_MODES}, not {mode!r}")
    df = with_tracking(df)
    if mode == "ignore":
        return df
    ties = [c for c in REPEAT_TIE_COLUMNS if c in df.columns]
    # Live rows come first, so the rank of a live row counts live rows only.
    exposures = Window.partitionBy("student_id", "content_item_id").orderBy(
        F.col(REJECTED_AT).isNotNull(), "timestamp_created", "activity_id", "item_position", *ties
    )
    known = F.col("student_id").isNotNull() & F.col("content_item_id").isNotNull()
    ranked = df.withColumn("_is_repeat", F.rank().over(exposures) > 1).withColumn("_is_repeat", alive() & known & F.col("_is_repeat"))
    if mode == "remove":
        return reject_rows(ranked, F.col("_is_repeat"), step).drop("_is_repeat")
    recoded = recode_rows(ranked, F.col("_is_repeat"), step)
    return recoded.withColumn("repeat", F.col("repeat") | F.col("_is_repeat")).drop("_is_repeat")


def omit_by_response_time(
    df: DataFrame,
    step: int,
    min_ms: float | None = None,
    max_ms: float | None = None,
    min_seconds: float | None = None,
    max_seconds: float | None = None,
) -> DataFrame:
    """Recode rapid guesses and overlong answers: time at or under the minimum, or over the maximum.

    Millisecond thresholds win over second thresholds. A null time is untouched; the test
    ignores status, so not-reached rows with such a time become omitted too.
    """
    lo = min_ms if min_ms is not None else (min_seconds * 1000.0 if min_seconds is not None else None)
    hi = max_ms if max_ms is not None else (max_seconds * 1000.0 if max_seconds is not None else None)
    ms = F.col("milliseconds_used")
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (ms <= F.lit(lo))
    if hi is not None:
        cond = cond | (ms > F.lit(hi))
    return recode_rows(with_tracking(df), cond, step)


# --- Exclusions ----------------------------------------------------------------------------


def drop_enrollment_cohort(df: DataFrame, cohort_enrollments: DataFrame, step: int) -> DataFrame:
    """Remove rows of sittings whose enrollment is listed; only that enrollment goes, null is kept."""
    ids = cohort_enrollments.select("enrollment_id").distinct()
    live = df.where(alive() & F.col("enrollment_id").isNotNull()).select(*SITTING_KEY, "enrollment_id").distinct()
    hit = live.join(ids, "enrollment_id", "left_semi")
    return reject_sittings_in(df, hit, step)


def drop_tutor_mode(df: DataFrame, step: int) -> DataFrame:
    """Remove rows of sittings taken in tutor mode; false and null stay."""
    return reject_rows(df, F.col("tutor_mode") == F.lit(True), step)


def drop_untimed(df: DataFrame, step: int) -> DataFrame:
    """Remove rows of untimed forms: the lower-cased form name ends in ``_untimed``."""
    return reject_rows(df, F.lower("template_name").endswith("_untimed"), step)


def drop_incomplete(df: DataFrame, step: int) -> DataFrame:
    """Keep only rows of completed sittings (status exactly ``completed`` or ``4``)."""
    return reject_rows(df, ~is_completed(), step)


def drop_slow_item_sittings(df: DataFrame, step: int, minutes: float) -> DataFrame:
    """Remove sittings where one item took longer than ``minutes``; 0 or None turns the rule off."""
    if not minutes:
        return df
    return reject_sittings(df, F.col("milliseconds_used") / F.lit(MS_PER_MINUTE) > F.lit(minutes), step)


def drop_slow_section_sittings(df: DataFrame, step: int, minutes: float) -> DataFrame:
    """Remove sittings where one section's summed item time exceeds ``minutes``; 0 or None is off."""
    if not minutes:
        return df
    per_section = Window.partitionBy(*SITTING_KEY, "section_title")
    total = F.sum(F.when(alive(), F.col("milliseconds_used"))).over(per_section) / F.lit(MS_PER_MINUTE)
    marked = df.withColumn("_slow_section", total > F.lit(minutes))
    return reject_sittings(marked, F.col("_slow_section"), step).drop("_slow_section")


def drop_slow_sittings(df: DataFrame, step: int, minutes: float) -> DataFrame:
    """Remove sittings whose summed item time exceeds ``minutes``; 0 or None is off."""
    if not minutes:
        return df
    total = sitting_sum(F.col("milliseconds_used")) / F.lit(MS_PER_MINUTE)
    return reject_rows(df, total > F.lit(minutes), step)


def drop_low_attempt_count(df: DataFrame, step: int, min_items: int) -> DataFrame:
    """Remove practice-bank sittings with fewer than ``min_items`` attempted rows."""
    df = with_tracking(df)
    attempted = sitting_count(F.col("attempted"))
    return reject_rows(df, is_bank_sitting() & (attempted < F.lit(min_items)), step)


def _section_attempts(df: DataFrame) -> Column:
    per_section = Window.partitionBy(*SITTING_KEY, "section_title")
    return F.count(F.when(alive() & F.col("attempted"), F.lit(1))).over(per_section)


def drop_low_section_count(df: DataFrame, section_map: DataFrame, step: int) -> DataFrame:
    """Remove sittings that attempted fewer items than a mapped section's ``min_items``.

    A sitting also goes when its attempted rows over all sections number fewer than the sum
    of all minimums of the map.
    """
    df = with_tracking(df)
    mins = section_map.groupBy(F.col("section_name").alias("_sec")).agg(F.max("min_items").alias("_min_items"))
    total_min = mins.agg(F.sum("_min_items")).scalar()
    joined = df.join(F.broadcast(mins), df["section_title"] == mins["_sec"], "left")
    marked = joined.withColumn("_short_section", _section_attempts(joined) < F.col("_min_items"))
    too_few = sitting_count(F.col("attempted")) < total_min
    marked = reject_sittings(marked, F.col("_short_section") | too_few, step)
    return marked.drop("_sec", "_min_items", "_short_section")


def drop_low_section_rate(df: DataFrame, section_map: DataFrame, step: int) -> DataFrame:
    """Remove sittings whose attempted share of a mapped section is under its threshold.

    The share is attempted rows over the section's ``num_questions``; exactly the threshold
    stays. Unmapped sections are not tested.
    """
    df = with_tracking(df)
    spec = section_map.groupBy(F.col("section_name").alias("_sec")).agg(
        F.max("num_questions").alias("_sec_len"), F.max("response_threshold").alias("_sec_threshold")
    )
    joined = df.join(F.broadcast(spec), df["section_title"] == spec["_sec"], "left")
    share = F.try_divide(_section_attempts(joined), F.col("_sec_len"))
    marked = joined.withColumn("_low_share", share < F.col("_sec_threshold"))
    return reject_sittings(marked, F.col("_low_share"), step).drop("_sec", "_sec_len", "_sec_threshold", "_low_share")


def drop_low_completion(df: DataFrame, step: int, fixed_forms_only: bool = False) -> DataFrame:
    """Remove sittings whose attempted rows over the form length fall under the form threshold.

    Needs the form limits attached. Exactly the threshold stays (6 of 8 at 0.75 stays).
    Recodes count against the sitting, since they clear ``attempted``.
    """
    df = with_tracking(df)
    share = F.try_divide(sitting_count(F.col("attempted")), F.col("num_questions"))
    cond = share < F.col("response_threshold")
    if fixed_forms_only:
        cond = cond & ~is_bank_sitting()
    return reject_rows(df, cond, step)


def drop_unscored_items(df: DataFrame, step: int) -> DataFrame:
    """Keep only rows with ``is_scored`` equal to 1; 0 and null go."""
    return reject_rows(df, ~F.coalesce(F.col("is_scored") == F.lit(1), F.lit(False)), step)


def drop_listed_sittings(df: DataFrame, excluded: DataFrame, step: int) -> DataFrame:
    """Remove sittings whose ``activity_id`` is on the exclusion list."""
    ids = excluded.select("activity_id").distinct()
    live = df.where(alive()).select(*SITTING_KEY).distinct()
    return reject_sittings_in(df, live.join(ids, "activity_id", "left_semi"), step)


def keep_first_administration(df: DataFrame, step: int) -> DataFrame:
    """Keep only each student's earliest surviving sitting of each form (ties to the smaller id).

    Works on the small table of live sittings: a partial aggregate finds each (student,
    form) first, and the later sittings go back to the fact table on the partitioning key.
    """
    order = F.struct("timestamp_created", "activity_id")
    live = df.where(alive()).select(*SITTING_KEY, "template_name", "timestamp_created").distinct()
    first = live.groupBy("student_id", "template_name").agg(F.min(order).alias("_first"))
    later = live.join(first, ["student_id", "template_name"]).where(order != F.col("_first"))
    return reject_sittings_in(df, later, step)


def drop_missing_display_order(df: DataFrame, step: int) -> DataFrame:
    """Remove sittings in which some row has no display position within its section."""
    return reject_sittings(df, F.col("item_section_position").isNull(), step)


def omitted_now() -> Column:
    """The row is an omission: omitted status originally or recoded by a step."""
    return (F.col("item_status") == F.lit(OMITTED)) | F.col(OMITTED_AT).isNotNull()


def not_reached() -> Column:
    return F.col("item_status") == F.lit(NOT_REACHED)
