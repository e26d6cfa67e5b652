"""The ordered cleaning profile, with its attrition ledger, rejects log and omission ledger.

Rules are data: each step has a name, the ledger section and sub-section it reports under,
a reason for the rejects log, whether it drops or recodes rows, and the function that
applies it. Steps run in order over one tagged frame (see
:mod:`examflow.operators.working`): a row's ``rejected_at`` is the first step that removed
it and ``omitted_at`` the first that recoded it. The cleaned rows and the three ledgers
are all read from that one frame, so no step costs an extra pass over the data; the frame
is materialised at the end when several readers share it (the attrition ledger) and left
lazy for a single reader.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.functions.conditions import OMITTED
from examflow.functions.text import canonical_response
from examflow.operators import rules
from examflow.operators.extract import enrollment_cohorts
from examflow.operators.keys import superseded_keys
from examflow.operators.prepare import break_item_names
from examflow.operators.rules import reject_rows
from examflow.operators.working import (
    OMITTED_AT,
    REJECTED_AT,
    SITTING_KEY,
    surviving,
    with_tracking,
    working_responses,
)
from examflow.session import cut_lineage
from examflow.sources.tables import Tables

DISQUALIFIERS = "Disqualifiers"
CLEANING_RULES = "Cleaning Rules"
EXTRAS = "Extras"
USER_REMOVAL = "user removal"
SEQUENCE_REMOVAL = "sequence removal"
ITEM_REMOVAL = "item removal"
RECODING = "re-coding"

DROP = "drop"
RECODE = "recode"

COHORT_NAMES = ("free_trial", "companion", "repeat")
EXCLUDED_FLAG = "_excluded_sitting"


def _cohort_flag(cohort: str) -> str:
    return f"_cohort_{cohort}"


@dataclass(frozen=True)
class Step:
    name: str
    section: str
    sub_section: str
    reason: str
    kind: str
    apply: Callable[[DataFrame, int], DataFrame]
    reads_survivors: bool = False


@dataclass(frozen=True)
class SideTables:
    """Lists and maps the rules read. ``None`` means the list is absent and its rule is skipped."""

    test_map: DataFrame | None = None
    section_map: DataFrame | None = None
    version_cutoffs: DataFrame | None = None
    old_versions: DataFrame | None = None
    superseded_keys: DataFrame | None = None
    cohorts: DataFrame | None = None
    excluded_sittings: DataFrame | None = None
    field_test_names: DataFrame | None = None


@dataclass(frozen=True)
class CleaningProfile:
    """Which rules run and with which thresholds; the defaults are the standard analysis profile."""

    drop_students_with_deleted: bool = True
    drop_duplicate_item_sittings: bool = True
    drop_missing_enrollment: bool = True
    drop_deleted_sittings: bool = True
    drop_impossible_scores: bool = True
    drop_negative_timing: bool = True
    drop_too_many_items: bool = True
    drop_over_time_limit: bool = True
    drop_staged_rows: bool = False
    drop_field_test_items: bool = False
    version_date_mode: str = "before"
    repeat_treatment: str = "omit"
    min_ms: float | None = 5000
    max_ms: float | None = None
    min_seconds: float | None = None
    max_seconds: float | None = None
    cohorts: tuple[str, ...] = COHORT_NAMES
    drop_tutor_mode: bool = True
    drop_untimed: bool = True
    drop_incomplete: bool = False
    item_minutes: float | None = None
    section_minutes: float | None = None
    total_minutes: float | None = None
    qbank: bool = False
    min_items_per_sitting: int | None = None
    drop_unscored_items: bool = False
    keep_first_administration: bool = True
    drop_missing_display_order: bool = True
    extra_recodes: tuple[tuple[str, Column], ...] = field(default=())


STANDARD_PROFILE = CleaningProfile()


def build_steps(profile: CleaningProfile, side: SideTables) -> list[Step]:
    """The enabled steps of ``profile``, in execution order."""
    p, s = profile, side
    steps: list[Step] = []

    def add(name, section, sub, reason, kind, fn, enabled=True, reads_survivors=False):
        if enabled:
            steps.append(Step(name, section, sub, reason, kind, fn, reads_survivors))

    if s.test_map is None and s.section_map is None and not p.qbank:
        raise ValueError("cleaning fixed forms needs a test map or a section map")
    add("keep_mapped_sections", DISQUALIFIERS, ITEM_REMOVAL, "section not in section map", DROP,
        lambda df, i: rules.keep_mapped_sections(df, s.section_map, i), s.section_map is not None)
    add("drop_students_with_deleted", DISQUALIFIERS, USER_REMOVAL, "student has a deleted sitting", DROP,
        rules.drop_students_with_deleted, p.drop_students_with_deleted)
    add("drop_duplicate_item_sittings", DISQUALIFIERS, USER_REMOVAL, "item delivered twice in a sitting", DROP,
        rules.drop_duplicate_item_sittings, p.drop_duplicate_item_sittings)
    add("drop_missing_enrollment", DISQUALIFIERS, USER_REMOVAL, "no enrollment", DROP,
        rules.drop_missing_enrollment, p.drop_missing_enrollment)
    add("drop_deleted_sittings", DISQUALIFIERS, SEQUENCE_REMOVAL, "deleted sitting", DROP,
        rules.drop_deleted_sittings, p.drop_deleted_sittings)
    add("drop_impossible_scores", DISQUALIFIERS, SEQUENCE_REMOVAL, "scored without a response", DROP,
        rules.drop_impossible_scores, p.drop_impossible_scores)
    add("drop_negative_timing", DISQUALIFIERS, SEQUENCE_REMOVAL, "negative item time", DROP,
        rules.drop_negative_timing, p.drop_negative_timing)
    if s.test_map is not None:
        add("attach_form_limits", DISQUALIFIERS, SEQUENCE_REMOVAL, "form not in test map", DROP,
            lambda df, i: rules.attach_form_limits(df, s.test_map, i))
        add("drop_too_many_items", DISQUALIFIERS, SEQUENCE_REMOVAL, "more items than the form holds", DROP,
            rules.drop_too_many_items, p.drop_too_many_items and not p.qbank)
        add("drop_over_time_limit", DISQUALIFIERS, SEQUENCE_REMOVAL, "over the time limit", DROP,
            rules.drop_over_time_limit, p.drop_over_time_limit and not p.qbank)
    add("drop_staged_rows", DISQUALIFIERS, ITEM_REMOVAL, "staged row", DROP, rules.drop_staged_rows, p.drop_staged_rows)
    add("drop_field_test_items", DISQUALIFIERS, ITEM_REMOVAL, "field-test item", DROP,
        lambda df, i: rules.drop_field_test_items(df, s.field_test_names, i),
        p.drop_field_test_items and s.field_test_names is not None)
    for name, condition in p.extra_recodes:
        add(name, CLEANING_RULES, RECODING, name, RECODE,
            lambda df, i, c=condition: rules.recode_as_omitted(df, c, i))
    add("omit_by_version_date", CLEANING_RULES, RECODING, "older item version", RECODE,
        lambda df, i: rules.omit_by_version_date(df, s.version_cutoffs, i, mode=p.version_date_mode),
        s.version_cutoffs is not None)
    add("omit_by_version_list", CLEANING_RULES, RECODING, "listed item version", RECODE,
        lambda df, i: rules.omit_by_version_list(df, s.old_versions, i), s.old_versions is not None)
    add("omit_superseded_keys", CLEANING_RULES, RECODING, "superseded key", RECODE,
        lambda df, i: rules.omit_superseded_keys(df, s.superseded_keys, i), s.superseded_keys is not None)
    add("handle_repeat_items", CLEANING_RULES, RECODING, "repeated item", DROP if p.repeat_treatment == "remove" else RECODE,
        lambda df, i: rules.handle_repeat_items(df, i, mode=p.repeat_treatment), p.repeat_treatment != "ignore")
    timed = any(v is not None for v in (p.min_ms, p.max_ms, p.min_seconds, p.max_seconds))
    add("omit_by_response_time", CLEANING_RULES, RECODING, "response time out of range", RECODE,
        lambda df, i: rules.omit_by_response_time(df, i, p.min_ms, p.max_ms, p.min_seconds, p.max_seconds), timed)
    if s.cohorts is not None:
        for cohort in p.cohorts:
            add(f"drop_enrollment_cohort_{cohort}", CLEANING_RULES, USER_REMOVAL, f"{cohort} enrollment", DROP,
                lambda df, i, c=cohort: rules.reject_rows(df, F.col(_cohort_flag(c)), i))
    add("drop_tutor_mode", CLEANING_RULES, SEQUENCE_REMOVAL, "tutor mode", DROP, rules.drop_tutor_mode, p.drop_tutor_mode)
    add("drop_untimed", CLEANING_RULES, SEQUENCE_REMOVAL, "untimed form", DROP, rules.drop_untimed, p.drop_untimed)
    add("drop_incomplete", CLEANING_RULES, SEQUENCE_REMOVAL, "incomplete sitting", DROP,
        rules.drop_incomplete, p.drop_incomplete)
    add("drop_slow_item_sittings", CLEANING_RULES, SEQUENCE_REMOVAL, "slow item", DROP,
        lambda df, i: rules.drop_slow_item_sittings(df, i, p.item_minutes), bool(p.item_minutes))
    add("drop_slow_section_sittings", CLEANING_RULES, SEQUENCE_REMOVAL, "slow section", DROP,
        lambda df, i: rules.drop_slow_section_sittings(df, i, p.section_minutes), bool(p.section_minutes))
    add("drop_slow_sittings", CLEANING_RULES, SEQUENCE_REMOVAL, "slow sitting", DROP,
        lambda df, i: rules.drop_slow_sittings(df, i, p.total_minutes), bool(p.total_minutes))
    add("drop_low_attempt_count", CLEANING_RULES, SEQUENCE_REMOVAL, "too few attempts", DROP,
        lambda df, i: rules.drop_low_attempt_count(df, i, p.min_items_per_sitting),
        p.qbank and p.min_items_per_sitting is not None)
    if s.section_map is not None and not p.qbank:
        if "min_items" in s.section_map.columns:
            add("drop_low_section_count", CLEANING_RULES, SEQUENCE_REMOVAL, "too few attempts in a section", DROP,
                lambda df, i: rules.drop_low_section_count(df, s.section_map, i))
        else:
            add("drop_low_section_rate", CLEANING_RULES, SEQUENCE_REMOVAL, "low attempted share in a section", DROP,
                lambda df, i: rules.drop_low_section_rate(df, s.section_map, i))
    add("drop_low_completion", CLEANING_RULES, SEQUENCE_REMOVAL, "low completion", DROP,
        rules.drop_low_completion, s.section_map is None and s.test_map is not None and not p.qbank)
    add("drop_unscored_items", EXTRAS, ITEM_REMOVAL, "unscored item", DROP, rules.drop_unscored_items, p.drop_unscored_items)
    add("drop_listed_sittings", EXTRAS, SEQUENCE_REMOVAL, "excluded sitting", DROP,
        lambda df, i: rules.reject_rows(df, F.col(EXCLUDED_FLAG), i), s.excluded_sittings is not None)
    add("keep_first_administration", EXTRAS, SEQUENCE_REMOVAL, "retake of a form", DROP,
        rules.keep_first_administration, p.keep_first_administration, reads_survivors=True)
    add("drop_missing_display_order", EXTRAS, SEQUENCE_REMOVAL, "missing display position", DROP,
        rules.drop_missing_display_order, p.drop_missing_display_order)
    return steps


@dataclass(frozen=True)
class CleaningResult:
    tagged: DataFrame
    steps: list[Step]

    @property
    def cleaned(self) -> DataFrame:
        return surviving(self.tagged)

    def step_table(self) -> DataFrame:
        spark = self.tagged.sparkSession
        rows = [(i, s.name, s.section, s.sub_section, s.reason, s.kind) for i, s in enumerate(self.steps, 1)]
        return spark.createDataFrame(rows, "step int, condition string, section string, sub_section string, reason string, kind string")


def sitting_flags(profile: CleaningProfile, side: SideTables) -> list[str]:
    """Names of the flag columns the side lists of ``side`` give under ``profile``."""
    return _cohort_flags(profile, side) + ([EXCLUDED_FLAG] if side.excluded_sittings is not None else [])


def _cohort_flags(profile: CleaningProfile, side: SideTables) -> list[str]:
    return [_cohort_flag(c) for c in profile.cohorts] if side.cohorts is not None else []


def flag_sittings(sittings: DataFrame, side: SideTables, profile: CleaningProfile) -> DataFrame:
    """Add the sitting-level side lists (enrollment cohorts, excluded sittings) as flag columns.

    Each list is reduced to one row per id before the left join (all cohorts in one pass), so
    the sittings keep their row count. A flag is true or null.
    """
    if side.cohorts is not None and profile.cohorts:
        cohort = F.col("cohort")
        ids = (
            side.cohorts.where(cohort.isin(*profile.cohorts))
            .groupBy("enrollment_id")
            .agg(*[F.max(F.when(cohort == F.lit(c), F.lit(True))).alias(_cohort_flag(c)) for c in profile.cohorts])
        )
        sittings = sittings.join(ids, "enrollment_id", "left")
    if side.excluded_sittings is not None:
        ex = side.excluded_sittings.select("activity_id").distinct().withColumn(EXCLUDED_FLAG, F.lit(True))
        sittings = sittings.join(ex, "activity_id", "left")
    return sittings


def sitting_flag_table(sittings: DataFrame, side: SideTables, profile: CleaningProfile) -> DataFrame:
    """One row per flagged sitting key: the excluded flag and, per cohort, the flagged enrollments.

    Built from the sitting dimension alone, keeping only sittings with some flag. Cohort
    flags belong to an enrollment, and a sitting key could carry more than one, so the
    table holds the set of flagged enrollments of the key rather than one flag.
    """
    cohorts, flags = _cohort_flags(profile, side), sitting_flags(profile, side)
    pairs = flag_sittings(sittings.select(*SITTING_KEY, "enrollment_id").distinct(), side, profile)
    any_flag = F.lit(False)
    for f in flags:
        any_flag = any_flag | F.coalesce(F.col(f), F.lit(False))
    aggs = [F.collect_set(F.when(F.col(c), F.col("enrollment_id"))).alias(f"{c}_ids") for c in cohorts]
    if EXCLUDED_FLAG in flags:
        aggs.append(F.max(EXCLUDED_FLAG).alias(EXCLUDED_FLAG))
    return pairs.where(any_flag).groupBy(*SITTING_KEY).agg(*aggs)


def attach_sitting_flags(
    working: DataFrame, side: SideTables, profile: CleaningProfile, sittings: DataFrame | None = None
) -> DataFrame:
    """Join the side-list flags to the working rows on the sitting key alone.

    The flag table (see :func:`sitting_flag_table`) comes from ``sittings`` when given, else
    from the working rows' own sitting keys. Joining on the key the working set is already
    partitioned on moves only the small flag table; each row then reads its own
    enrollment's cohort flags, so rows are never multiplied.
    """
    flags = sitting_flags(profile, side)
    if not flags or all(f in working.columns for f in flags):
        return working
    table = sitting_flag_table(working if sittings is None else sittings, side, profile)
    joined = working.join(table, SITTING_KEY, "left")
    cohort_cols = {
        c: F.when(F.array_contains(F.col(f"{c}_ids"), F.col("enrollment_id")), F.lit(True))
        for c in _cohort_flags(profile, side)
    }
    return joined.withColumns(cohort_cols).drop(*[f"{c}_ids" for c in cohort_cols])


def clean_responses(
    working: DataFrame,
    side: SideTables,
    profile: CleaningProfile = STANDARD_PROFILE,
    sittings: DataFrame | None = None,
    materialise: bool = True,
) -> CleaningResult:
    """Apply ``profile`` to the prepared working rows; the result holds the materialised tagged frame.

    Steps that look up the other surviving sittings of a student (first administrations)
    read the tagged frame twice; the frame is materialised before them, so the earlier steps
    are neither planned nor computed twice. ``sittings`` (the sitting table) lets the side-list flags be derived without a second pass over the
    working rows. With ``materialise`` false the final frame is left lazy, for callers that
    read it only once (the cleaned rows alone, or one ledger).
    """
    steps = build_steps(profile, side)
    tagged = with_tracking(attach_sitting_flags(working, side, profile, sittings))
    for i, step in enumerate(steps, 1):
        if step.reads_survivors and i > 1:
            tagged = cut_lineage(tagged)
        tagged = step.apply(tagged, i)
    return CleaningResult(tagged=cut_lineage(tagged) if materialise else tagged, steps=steps)


def _losses_and_totals(tagged: DataFrame, key: list[str] | None, closing_step: int) -> DataFrame:
    """Per step, how many entities of ``key`` vanish there, plus opening and closing totals.

    An entity vanishes at the step that removed its last row. With ``key`` None the entities
    are the rows themselves. Totals are read off the same per-entity table (step 0 holds all
    entities, ``closing_step`` the survivors), so no distinct count re-reads the rows.
    """
    survives = F.col(REJECTED_AT).isNull()
    if key is None:
        per = tagged.select(F.col(REJECTED_AT).alias("_last"), survives.alias("_survives"))
    else:
        per = tagged.groupBy(*key).agg(F.max(REJECTED_AT).alias("_last"), F.bool_or(survives).alias("_survives"))
    lost = per.where(~F.col("_survives")).groupBy(F.col("_last").alias("step")).agg(F.count("*").alias("n"))
    totals = per.agg(F.count("*").alias("_all"), F.count_if("_survives").alias("_kept")).select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("step"), F.col("_all").alias("n")),
                F.struct(F.lit(closing_step).alias("step"), F.col("_kept").alias("n")),
            )
        ).alias("e")
    )
    return lost.unionByName(totals.select("e.step", "e.n"))


def attrition_ledger(result: CleaningResult) -> DataFrame:
    """Per step, the sittings, students, item names and rows lost, with opening and closing totals.

    An entity is lost at the step that removed its last row, so the losses of all steps add
    up to the opening total minus the closing total. Rows come in step order.
    """
    t = result.tagged
    closing_step = len(result.steps) + 1
    spark = t.sparkSession
    ends = spark.createDataFrame(
        [(0, "Totals", "opening totals", "opening totals"), (closing_step, "Totals", "closing totals", "closing totals")],
        "step int, section string, sub_section string, condition string",
    )
    ledger = result.step_table().select("step", "section", "sub_section", "condition").unionByName(ends)
    counts = {"sittings": SITTING_KEY, "students": ["student_id"], "item_names": ["content_item_name"], "rows": None}
    for name, key in counts.items():
        ledger = ledger.join(_losses_and_totals(t, key, closing_step).withColumnRenamed("n", name), "step", "left")
    return ledger.select(
        "step", "section", "sub_section", "condition", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    ).orderBy("step")


def rejects_log(result: CleaningResult) -> DataFrame:
    """Each rejected (student, enrollment, form) with the step and reason, for the steps that drop rows."""
    drops = result.step_table().where(F.col("kind") == F.lit(DROP)).select(F.col("step").alias(REJECTED_AT), "condition", "reason")
    return (
        result.tagged.where(F.col(REJECTED_AT).isNotNull())
        .select("student_id", "enrollment_id", "template_id", "template_name", REJECTED_AT)
        .distinct()
        .join(drops, REJECTED_AT, "inner")
        .select("student_id", "enrollment_id", "template_id", "template_name",
                F.col(REJECTED_AT).alias("step"), "condition", "reason")
    )


def omission_ledger(result: CleaningResult) -> DataFrame:
    """For each recoding step: omitted rows, and sittings and students with an omission, before and after.

    Counts cover the rows still in the data when the step ran. ``*_affected`` is the change
    in the total, not the number of rows the step touched.
    """
    recodes = [(i, s.name) for i, s in enumerate(result.steps, 1) if s.kind == RECODE]
    spark = result.tagged.sparkSession
    schema = (
        "step int, condition string, rows_before bigint, rows_after bigint, rows_affected bigint, "
        "sittings_before bigint, sittings_after bigint, sittings_affected bigint, "
        "students_before bigint, students_after bigint, students_affected bigint"
    )
    if not recodes:
        return spark.createDataFrame([], schema)
    t = result.tagged
    orig = F.col("original_status") == F.lit(OMITTED)
    om = F.col(OMITTED_AT)
    flags = {}
    for i, _ in recodes:
        live = F.col(REJECTED_AT).isNull() | (F.col(REJECTED_AT) > F.lit(i))
        flags[f"b{i}"] = live & F.coalesce(orig | (om < F.lit(i)), F.lit(False))
        flags[f"a{i}"] = live & F.coalesce(orig | (om <= F.lit(i)), F.lit(False))
    per_sitting = t.groupBy(*SITTING_KEY).agg(
        *[F.count_if(c).alias(f"r{k}") for k, c in flags.items()],
        *[F.bool_or(c).alias(f"s{k}") for k, c in flags.items()],
    )
    per_student = per_sitting.groupBy("student_id").agg(
        *[F.sum(f"r{k}").alias(f"r{k}") for k in flags],
        *[F.count_if(F.col(f"s{k}")).alias(f"s{k}") for k in flags],
        *[F.bool_or(F.col(f"s{k}")).alias(f"u{k}") for k in flags],
    )
    total = per_student.agg(
        *[F.coalesce(F.sum(f"r{k}"), F.lit(0)).alias(f"r{k}") for k in flags],
        *[F.coalesce(F.sum(f"s{k}"), F.lit(0)).alias(f"s{k}") for k in flags],
        *[F.count_if(F.col(f"u{k}")).alias(f"u{k}") for k in flags],
    )
    structs = []
    for i, name in recodes:
        b, a = f"b{i}", f"a{i}"
        structs.append(
            F.struct(
                F.lit(i).alias("step"), F.lit(name).alias("condition"),
                F.col(f"r{b}").alias("rows_before"), F.col(f"r{a}").alias("rows_after"),
                (F.col(f"r{a}") - F.col(f"r{b}")).alias("rows_affected"),
                F.col(f"s{b}").alias("sittings_before"), F.col(f"s{a}").alias("sittings_after"),
                (F.col(f"s{a}") - F.col(f"s{b}")).alias("sittings_affected"),
                F.col(f"u{b}").alias("students_before"), F.col(f"u{a}").alias("students_after"),
                (F.col(f"u{a}") - F.col(f"u{b}")).alias("students_affected"),
            )
        )
    out = total.select(F.explode(F.array(*structs)).alias("e")).select("e.*")
    return out.select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], schema).schema.fields])


# --- Dataset jobs ------------------------------------------------------------------------------


def prepare_responses(t: Tables, re_order: bool = True, responses: DataFrame | None = None) -> DataFrame:
    """Working rows ready for cleaning: break screens removed, only versions the content file knows,
    responses in canonical form. ``responses`` takes the place of the table of that name."""
    working = working_responses(t.responses if responses is None else responses, t.sittings)
    known = (
        t.item_versions.select("content_item_id", F.lower("content_item_name").alias("content_item_name"))
        .where(F.col("content_item_id").isNotNull() & F.col("content_item_name").isNotNull())
        .distinct()
    )
    kept = (
        working.join(break_item_names(t.item_versions), "content_item_name", "left_anti")
        .join(known, ["content_item_id", "content_item_name"], "left_semi")
    )
    return kept.withColumn("raw_response", canonical_response("raw_response", re_order=re_order))


def standard_side_tables(t: Tables) -> SideTables:
    """Side tables of the standard profile: the form specs as test map, superseded keys and cohorts."""
    return SideTables(
        test_map=t.form_specs,
        superseded_keys=superseded_keys(t.item_versions),
        cohorts=enrollment_cohorts(t.purchases, t.products),
    )


def run_standard_cleaning(
    spark: SparkSession,
    base_dir: str,
    profile: CleaningProfile = STANDARD_PROFILE,
    materialise: bool = True,
    responses: DataFrame | None = None,
) -> CleaningResult:
    """Clean the response table, or ``responses`` in its place."""
    t = Tables(spark, base_dir)
    prepared = prepare_responses(t, responses=responses)
    return clean_responses(prepared, standard_side_tables(t), profile, sittings=t.sittings, materialise=materialise)


CLEANED_COLUMNS = [
    "student_id", "enrollment_id", "activity_id", "template_name", "item_position", "section_title",
    "item_section_position", "content_item_id", "content_item_name", "item_status", "raw_response",
    "item_score", "milliseconds_used", "attempted", "original_response", "original_score", "repeat",
]


def clean_item_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned responses of the standard profile."""
    return run_standard_cleaning(spark, base_dir, materialise=False).cleaned.select(*CLEANED_COLUMNS)


def attrition_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attrition_ledger(run_standard_cleaning(spark, base_dir))


def rejects_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rejects_log(run_standard_cleaning(spark, base_dir, materialise=False))


def omission_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return omission_ledger(run_standard_cleaning(spark, base_dir, materialise=False))
