"""Extraction of responses from the item event log, and cohort selection.

The log holds one row per event on an item instance. For each delivered item the extract
attaches the newest submitted interaction (the response) and the newest event of any kind
(review flags and final timing). "Newest" is the greatest timestamp, then the greatest
event id, so ties never depend on input order. Both picks are ``max(struct)`` aggregates
keyed by item instance: partial aggregation runs before the shuffle and no window has to
hold an instance's events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.functions.conditions import BANK_SEQUENCE_TYPES, NOT_REACHED, OMITTED, RESPONDED
from examflow.functions.text import strip_ws

INSTANCE_KEY = ["parent_instance_id", "item_id"]

SUBMISSION_COLUMNS = [
    "event_id", "activity_id", "section_id", "event_timestamp", "choice_native_position",
    "item_scored_response", "item_score", "time_test_total",
]
LAST_EVENT_COLUMNS = [
    "event_id", "activity_id", "event_type", "event_timestamp", "time_test_total",
    "is_reviewed", "time_review_total", "time_explanation_total",
]

EXTRACT_COLUMNS = [
    "student_id", "activity_id", "item_position", "section_title", "content_item_id", "content_item_name",
    "interaction_type", "milliseconds_used", "is_scored", "scored_response", "raw_response", "item_status",
    "field_test", "item_score", "item_submitted_timestamp", "is_reviewed", "milliseconds_review_total",
    "milliseconds_review_explanation",
]

# Time on an item above which an unsubmitted item counts as seen (omitted) rather than not reached.
SEEN_AFTER_MS = 100


def _newest(columns: list[str], where: Column | None = None) -> Column:
    fields = F.struct("event_timestamp", "event_id", *[c for c in columns if c not in ("event_timestamp", "event_id")])
    return F.max(fields if where is None else F.when(where, fields))


def _is_submission() -> Column:
    return (F.col("event_type") == F.lit("interact")) & (F.col("is_submitted") == F.lit(1))


def last_submission(item_events: DataFrame) -> DataFrame:
    """The newest submitted interaction of each item instance; instances without one have no row."""
    picked = (
        item_events.where(_is_submission())
        .groupBy(*INSTANCE_KEY)
        .agg(_newest(SUBMISSION_COLUMNS).alias("_s"))
    )
    return picked.select(*INSTANCE_KEY, *[F.col(f"_s.{c}").alias(c) for c in SUBMISSION_COLUMNS])


def last_event(item_events: DataFrame) -> DataFrame:
    """The newest event of any kind of each item instance."""
    picked = item_events.groupBy(*INSTANCE_KEY).agg(_newest(LAST_EVENT_COLUMNS).alias("_f"))
    return picked.select(*INSTANCE_KEY, *[F.col(f"_f.{c}").alias(c) for c in LAST_EVENT_COLUMNS])


def instance_state(item_events: DataFrame) -> DataFrame:
    """Per item instance: newest submission ``s``, newest event ``f`` and the distinct places it was delivered in.

    One scan and one shuffle, for a stored log as for a stream.
    """
    added = F.col("event_type") == F.lit("add_content")
    place = F.struct("activity_id", "section_id", F.lower("item_name").alias("item_name"), "position", "scorable")
    return item_events.groupBy(*INSTANCE_KEY).agg(
        _newest(SUBMISSION_COLUMNS, _is_submission()).alias("s"),
        _newest(LAST_EVENT_COLUMNS).alias("f"),
        F.collect_set(F.when(added, place)).alias("placements"),
    )


def started_sittings(sitting_events: DataFrame) -> DataFrame:
    """Sittings with at least one ``start`` event (exact case)."""
    return sitting_events.where(F.col("event_type") == F.lit("start")).select("activity_id").distinct()


def titled_sections(section_starts: DataFrame) -> DataFrame:
    return (
        section_starts.where(F.col("section_title").isNotNull())
        .select("activity_id", "section_id", "section_title")
        .distinct()
    )


def sitting_students(sittings: DataFrame) -> DataFrame:
    return sittings.select("activity_id", "student_id").distinct()


def delivered_items(
    item_events: DataFrame, section_starts: DataFrame, sitting_events: DataFrame, sittings: DataFrame
) -> DataFrame:
    """Every item delivered in a titled section of a started sitting, with its student.

    Repeated ``add_content`` events and repeated start events give one row.
    """
    added = item_events.where(F.col("event_type") == F.lit("add_content")).select(
        "activity_id", "section_id", *INSTANCE_KEY, F.lower("item_name").alias("item_name"), "position", "scorable"
    ).distinct()
    return (
        added.join(open_sections(section_starts, sitting_events, sittings), ["activity_id", "section_id"], "inner")
        .select(
            "student_id", "activity_id", "section_id", "section_title", *INSTANCE_KEY,
            "item_name", "position", "scorable",
        )
        .distinct()
    )


def field_test_flags(item_tag_links: DataFrame, tag_name: str = "fieldtest") -> DataFrame:
    """``'1'`` for item versions carrying the field-test tag."""
    return (
        item_tag_links.where(F.col("tag_name") == F.lit(tag_name))
        .select(F.col("item_id"), F.lit("1").alias("field_test"))
        .distinct()
    )


def interaction_types(item_versions: DataFrame) -> DataFrame:
    """Per item version, the least lower-cased interaction-type tag of its ``question`` rows."""
    return (
        item_versions.where(F.col("content_item_type") == F.lit("question"))
        .groupBy(F.col("content_item_id").alias("item_id"))
        .agg(F.min(F.lower("interaction_type_tag")).alias("interaction_type"))
    )


def classify_item_status(submitted: Column, milliseconds: Column) -> Column:
    """Responded if a submission is attached; else omitted if time on it exceeds 100 ms; else not reached."""
    return (
        F.when(submitted, F.lit(RESPONDED))
        .when(milliseconds > F.lit(SEEN_AFTER_MS), F.lit(OMITTED))
        .otherwise(F.lit(NOT_REACHED))
    )


def whole_second(t: Column) -> Column:
    """A zone-less timestamp cut to the second, whatever the session's time zone."""
    second = F.extract(F.lit("second"), t)
    return (t - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), second - F.floor(second))).cast("timestamp_ntz")


def open_sections(section_starts: DataFrame, sitting_events: DataFrame, sittings: DataFrame) -> DataFrame:
    """Titled sections of started sittings, with the student."""
    return (
        titled_sections(section_starts)
        .join(started_sittings(sitting_events), "activity_id", "left_semi")
        .join(sitting_students(sittings), "activity_id", "inner")
    )


def assemble_responses(
    instances: DataFrame, sections: DataFrame, item_versions: DataFrame, item_tag_links: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Build response rows from the state of item instances and the sections of :func:`open_sections`.

    The submission is attached only when it was made in the delivered section, the last
    event only when it belongs to the same sitting. ``keep`` names columns of ``instances`` to
    carry along.
    """
    placed = instances.select(*INSTANCE_KEY, "s", "f", F.explode("placements").alias("_p")).select(
        *INSTANCE_KEY, "s", "f", "_p.activity_id", "_p.section_id", "_p.item_name", "_p.position", "_p.scorable"
    )
    joined = placed.join(sections, ["activity_id", "section_id"], "inner")
    s_ok = F.col("s").isNotNull() & (F.col("s.section_id") == F.col("section_id"))
    f_ok = F.col("f").isNotNull() & (F.col("f.activity_id") == F.col("activity_id"))

    def from_s(field: str) -> Column:
        return F.when(s_ok, F.col(f"s.{field}"))

    def from_f(field: str) -> Column:
        return F.when(f_ok, F.col(f"f.{field}"))

    ms = F.coalesce(from_s("time_test_total"), from_f("time_test_total"))
    rows = joined.select(
        *keep,
        "student_id",
        "activity_id",
        F.col("position").alias("item_position"),
        "section_title",
        F.col("item_id").alias("content_item_id"),
        F.col("item_name").alias("content_item_name"),
        "item_id",
        ms.alias("milliseconds_used"),
        F.col("scorable").alias("is_scored"),
        from_s("item_scored_response").alias("scored_response"),
        from_s("choice_native_position").alias("raw_response"),
        classify_item_status(s_ok, ms).alias("item_status"),
        from_s("item_score").alias("item_score"),
        whole_second(from_s("event_timestamp")).alias("item_submitted_timestamp"),
        from_f("is_reviewed").alias("is_reviewed"),
        from_f("time_review_total").alias("milliseconds_review_total"),
        from_f("time_explanation_total").alias("milliseconds_review_explanation"),
    )
    return (
        rows.join(interaction_types(item_versions), "item_id", "left")
        .join(field_test_flags(item_tag_links), "item_id", "left")
        .select(*keep, *EXTRACT_COLUMNS)
        .distinct()
    )


def extract_responses(
    item_events: DataFrame,
    section_starts: DataFrame,
    sitting_events: DataFrame,
    sittings: DataFrame,
    item_versions: DataFrame,
    item_tag_links: DataFrame,
) -> DataFrame:
    """One response row per delivered item: status, final response, score and timing."""
    sections = open_sections(section_starts, sitting_events, sittings)
    return assemble_responses(instance_state(item_events), sections, item_versions, item_tag_links)


def exclude_test_accounts(person_emails: DataFrame, domains: list[str]) -> DataFrame:
    """Persons whose newest address (greatest list index, ties to the greater address) is a real one.

    The address must be present and, trimmed and compared without case, must not end with
    ``@`` and a listed domain.
    """
    newest = person_emails.groupBy("person_id").agg(F.max(F.struct("list_index", "email")).alias("_e"))
    email = F.col("_e.email")
    address = F.lower(strip_ws(email))
    test = F.lit(False)
    for d in domains:
        test = test | address.endswith("@" + d.lower())
    return newest.where(email.isNotNull() & ~test).select("person_id", email.alias("email"))


def select_cohort(
    sittings: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    programs: DataFrame,
    person_emails: DataFrame,
    start_date: str,
    end_date: str,
    form_prefix: str | None,
    source_system: str,
    program_short_name: str,
    test_domains: list[str],
    forms: list[str] | None = None,
) -> DataFrame:
    """Sittings of an analysis cohort.

    Completed (by date, inclusive) in the range, on the listed forms (or forms starting with
    ``form_prefix``), from the given source, not in tutor mode and not a practice bank (null
    passes both), with an enrollment bought for a product of the program by a person whose
    newest address is not a test account.
    """
    day = F.to_date("timestamp_completed")
    cond = (
        day.between(F.to_date(F.lit(start_date)), F.to_date(F.lit(end_date)))
        & (F.col("source_system") == F.lit(source_system))
        & ~F.coalesce(F.col("tutor_mode"), F.lit(False))
        & ~F.coalesce(F.col("sequence_type").isin(*BANK_SEQUENCE_TYPES), F.lit(False))
    )
    if forms is not None:
        cond = cond & F.col("template_name").isin(*forms)
    if form_prefix is not None:
        cond = cond & F.col("template_name").startswith(form_prefix)
    program_products = products.join(
        programs.where(F.col("short_name") == F.lit(program_short_name)).select("program_id"), "program_id", "left_semi"
    ).select("product_id")
    enrollments = (
        purchases.join(program_products, "product_id", "left_semi")
        .join(exclude_test_accounts(person_emails, test_domains).select("person_id"), "person_id", "left_semi")
        .select("enrollment_id")
        .distinct()
    )
    return (
        sittings.where(cond)
        .join(enrollments, "enrollment_id", "left_semi")
        .select("source_system", "history_db_id", "student_id", "activity_id")
        .distinct()
    )


def enrollment_cohorts(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Enrollments to exclude, with their cohort: ``free_trial``, ``companion`` or ``repeat``.

    Subtypes are compared trimmed and lower-cased; repeat purchases are transaction codes
    404, 405 and 406. An enrollment may fall in several cohorts.
    """
    subtype = F.lower(strip_ws(F.col("product_subtype")))
    joined = purchases.join(products.select("product_id", "product_subtype"), "product_id", "left")
    labelled = joined.select(
        "enrollment_id",
        F.array_compact(
            F.array(
                F.when(subtype == F.lit("free trial"), F.lit("free_trial")),
                F.when(subtype == F.lit("online companion"), F.lit("companion")),
                F.when(F.col("transaction_code").isin(404, 405, 406), F.lit("repeat")),
            )
        ).alias("_cohorts"),
    )
    return labelled.select("enrollment_id", F.explode("_cohorts").alias("cohort")).distinct()
