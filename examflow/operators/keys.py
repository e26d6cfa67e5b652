"""Answer-key versions.

An item name can have several versions (item ids); a version's key can change. These
operators find each name's current version, list versions whose key conflicts, infer keys
from scored responses, and summarise which responses earned a point where keys conflict.
All of them are aggregates (partial, then final), so even an item answered by most
students is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from examflow.functions.conditions import OMIT_CODE, ORDER_FREE_TYPES
from examflow.functions.text import canonical_response, strip_ws
from examflow.operators.working import distinct_responses

VERSION_KEY = ["content_item_id", "content_item_name"]


def lowered_content(item_versions: DataFrame) -> DataFrame:
    """Content rows with the item name lower-cased."""
    return item_versions.withColumn("content_item_name", F.lower("content_item_name"))


def rollup_interaction_types(item_versions: DataFrame, order_free_types: tuple[str, ...] = ORDER_FREE_TYPES) -> DataFrame:
    """Per item version, its sorted distinct interaction-type tags and how many are order-free."""
    tags = F.array_sort(F.collect_set(F.lower("interaction_type_tag")))
    order_free = F.array(*[F.lit(t) for t in order_free_types])
    return (
        lowered_content(item_versions)
        .groupBy(*VERSION_KEY)
        .agg(tags.alias("_tags"))
        .select(
            *VERSION_KEY,
            F.when(F.size("_tags") > 0, F.array_join("_tags", ",")).alias("tags"),
            F.size(F.array_intersect("_tags", order_free)).cast("int").alias("sort_choices"),
        )
    )


def with_canonical_answer(item_versions: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Content rows (name lower-cased) with ``canonical_answer`` added.

    Keys of versions with an order-free type are put in canonical form; keys of other
    tagged versions are only trimmed; keys of untagged versions stay as they are.
    """
    content = lowered_content(item_versions)
    rollup = rollup if rollup is not None else rollup_interaction_types(item_versions)
    joined = content.join(rollup, VERSION_KEY, "left")
    answer = F.col("correct_answer")
    canonical = (
        F.when(F.col("sort_choices") > 0, canonical_response(answer))
        .when(F.col("tags").isNotNull(), strip_ws(answer))
        .otherwise(answer)
    )
    return joined.withColumn("canonical_answer", canonical)


def canonicalize_keys(item_versions: DataFrame) -> DataFrame:
    """One row per distinct (version, name, key) with the key in canonical form."""
    return with_canonical_answer(item_versions).select(*VERSION_KEY, "correct_answer", "canonical_answer").distinct()


def current_keys(item_versions: DataFrame) -> DataFrame:
    """The current version of each item name: the one modified last, ties to the greater id.

    A null modification date never wins. The key is the least non-null canonical key of the
    version's rows; points and choice count the greatest non-null values.
    """
    keyed = with_canonical_answer(item_versions)
    newest = (
        keyed.where(F.col("last_modified").isNotNull())
        .groupBy("content_item_name")
        .agg(F.max(F.struct("last_modified", "content_item_id")).alias("_newest"))
        .select("content_item_name", F.col("_newest.content_item_id").alias("content_item_id"),
                F.col("_newest.last_modified").alias("last_modified"))
    )
    per_version = keyed.groupBy(*VERSION_KEY).agg(
        F.min("canonical_answer").alias("correct_answer"),
        F.max("max_points").alias("max_points"),
        F.max("count_choices").alias("count_choices"),
    )
    return newest.join(per_version, VERSION_KEY, "left").select(
        "content_item_name", "content_item_id", "correct_answer", "max_points", "count_choices", "last_modified"
    )


def with_several_answers(answers: DataFrame, by: str) -> DataFrame:
    """Items (column ``by``) with more than one distinct ``canonical_answer``; null counts as one."""
    several = F.count_distinct(F.struct("canonical_answer")) > 1
    return answers.groupBy(by).agg(several.alias("_several")).where("_several").select(by)


def conflicting_keys(item_versions: DataFrame) -> DataFrame:
    """Every version row of item names with more than one distinct canonical key (null counts)."""
    keyed = with_canonical_answer(item_versions)
    return (
        keyed.join(with_several_answers(keyed, "content_item_name"), "content_item_name", "left_semi")
        .select("content_item_name", "content_item_id", "canonical_answer", "last_modified")
        .distinct()
    )


def superseded_keys(item_versions: DataFrame) -> DataFrame:
    """Conflicting versions other than the current one, even where their key equals the current key."""
    current = current_keys(item_versions).select("content_item_name", F.col("content_item_id").alias("_current_id"))
    return (
        conflicting_keys(item_versions)
        .join(current, "content_item_name", "left")
        .where(F.col("_current_id").isNull() | (F.col("content_item_id") != F.col("_current_id")))
        .select("content_item_name", "content_item_id", "canonical_answer")
        .distinct()
    )


def version_max_points(item_versions: DataFrame) -> DataFrame:
    """Greatest non-null maximum points of each (item id, lower-cased name)."""
    return (
        lowered_content(item_versions)
        .groupBy(*VERSION_KEY)
        .agg(F.max("max_points").alias("max_points"))
        .where(F.col("max_points").isNotNull())
    )


def scored_correct(responses: DataFrame, full_marks: DataFrame | None = None) -> DataFrame:
    """Distinct response rows that earned exactly one point, with the response in canonical form as ``response``.

    With ``full_marks`` (the result of :func:`version_max_points`) rows must have earned their
    version's maximum instead; versions without a positive maximum have none.
    """
    rows = distinct_responses(responses)
    if full_marks is None:
        rows = rows.where(F.col("item_score") == F.lit(1.0))
    else:
        marks = full_marks.where("max_points > 0").select(*VERSION_KEY, F.col("max_points").alias("_full"))
        rows = rows.join(marks, VERSION_KEY).where(F.col("item_score") == F.col("_full")).drop("_full")
    return rows.withColumn("response", canonical_response("raw_response"))


def observed_answers(responses: DataFrame, full_marks: DataFrame | None = None) -> DataFrame:
    """The rows of :func:`scored_correct` that really hold an answer: not null, blank or the omission code."""
    r = F.col("raw_response")
    return scored_correct(responses, full_marks).where(r.isNotNull() & (r != F.lit(OMIT_CODE)) & (strip_ws(r) != F.lit("")))


def infer_keys(responses: DataFrame, by: str = "content_item_name", full_marks: DataFrame | None = None) -> DataFrame:
    """Infer each item's key from responses that scored exactly one point, most recent first.

    Per version, the canonical response seen most recently wins (ties to the greater text);
    per name, the version whose chosen response was seen most recently (ties to the greater id).
    With ``by="content_item_id"`` every version keeps its own key. For ``full_marks`` see
    :func:`scored_correct`.
    """
    (other,) = (c for c in VERSION_KEY if c != by)
    rows = observed_answers(responses, full_marks).where(F.col("item_submitted_timestamp").isNotNull())
    per_response = rows.groupBy(*VERSION_KEY, "response").agg(F.max("item_submitted_timestamp").alias("last_seen"))
    per_version = per_response.groupBy(*VERSION_KEY).agg(F.max(F.struct("last_seen", "response")).alias("_best"))
    per_item = per_version.groupBy(by).agg(
        F.max(F.struct(F.col("_best.last_seen"), F.col(other), F.col("_best.response"))).alias("_pick")
    )
    return per_item.withColumn(other, F.col(f"_pick.{other}")).select(
        "content_item_name",
        "content_item_id",
        F.col("_pick.response").alias("inferred_key"),
        F.col("_pick.last_seen").alias("last_seen"),
    )


def known_answers(
    item_versions: DataFrame, responses: DataFrame, observed: bool, full_marks: DataFrame | None = None
) -> DataFrame:
    """Item ids and names with each ``canonical_answer``: the declared keys, or the answers that earned credit."""
    if observed:
        return observed_answers(responses, full_marks).select(*VERSION_KEY, F.col("response").alias("canonical_answer"))
    return with_canonical_answer(item_versions).select(*VERSION_KEY, "canonical_answer")


def describe_key_conflicts(
    responses: DataFrame,
    item_versions: DataFrame,
    by: str = "content_item_name",
    observed: bool = False,
    full_marks: DataFrame | None = None,
) -> DataFrame:
    """For items with conflicting keys: students and first/last date per response scoring exactly 1.

    Items are names, or versions with ``by="content_item_id"``. Keys conflict as declared, or
    with ``observed`` when different answers earned credit. With no conflict the result is
    simply empty. For ``full_marks`` see :func:`scored_correct`.
    """
    items = with_several_answers(known_answers(item_versions, responses, observed, full_marks), by)
    rows = scored_correct(responses, full_marks).where(F.col("raw_response").isNotNull()).join(items, by, "left_semi")
    return rows.groupBy(by, "response").agg(
        F.count_distinct("student_id").alias("students"),
        F.min("item_submitted_timestamp").alias("first_seen"),
        F.max("item_submitted_timestamp").alias("last_seen"),
    )


@dataclass(frozen=True)
class ResolvedKeys:
    keys: DataFrame
    conflicting_pairs: DataFrame
    conflict_summary: DataFrame


def resolve_keys(
    item_versions: DataFrame,
    responses: DataFrame,
    observed: bool = False,
    by: str = "content_item_name",
    full_credit: bool = False,
) -> ResolvedKeys:
    """Answer keys by item name, or by version with ``by="content_item_id"``.

    Declared mode gives one row per distinct (item, canonical key), null keys excluded.
    Observed mode gives the one key that :func:`infer_keys` finds for each item; answers count
    when they earned one point, or with ``full_credit`` the version's maximum. In both,
    ``conflicting`` is true when the item has more than one such key or answer;
    ``conflicting_pairs`` lists all of these and ``conflict_summary`` is the table of
    :func:`describe_key_conflicts`.
    """
    full_marks = version_max_points(item_versions) if full_credit else None
    pairs = (
        known_answers(item_versions, responses, observed, full_marks)
        .where(F.col("canonical_answer").isNotNull())
        .select(by, "canonical_answer")
        .distinct()
    )
    flags = pairs.groupBy(by).agg((F.count("*") > 1).alias("conflicting"))
    flagged = pairs.join(flags, by).select(by, "canonical_answer", "conflicting")
    keys = flagged
    if observed:
        inferred = infer_keys(responses, by, full_marks).select(by, F.col("inferred_key").alias("canonical_answer"))
        keys = inferred.join(flags, by).select(by, "canonical_answer", "conflicting")
    return ResolvedKeys(
        keys=keys,
        conflicting_pairs=flagged.where("conflicting"),
        conflict_summary=describe_key_conflicts(responses, item_versions, by, observed, full_marks),
    )


def version_in_force(working: DataFrame, item_versions: DataFrame) -> DataFrame:
    """The item version and answer key in force when each row's sitting was created.

    A version comes into force when it was modified and stays until another of its name does; of versions
    modified at the same moment the greater id wins, and null dates never count. ``outdated`` tells
    whether the row answers another version; all added columns are null before the first version.

    The history of an item is one sorted array, which a row searches from its end, so neither the
    rows nor a much-used item are sorted or gathered.
    """
    history = (
        with_canonical_answer(item_versions).where(F.col("last_modified").isNotNull())
        .groupBy("content_item_name", "last_modified", "content_item_id").agg(F.min("canonical_answer").alias("key"))
        .groupBy("content_item_name", "last_modified").agg(F.max_by(F.struct("content_item_id", "key"), "content_item_id").alias("version"))
        .groupBy("content_item_name").agg(F.array_sort(F.collect_list(F.struct("last_modified", "version"))).alias("_history"))
    )
    begun = F.filter("_history", lambda v: v["last_modified"] <= F.col("timestamp_created"))
    found = working.join(history, "content_item_name", "left").withColumn("_now", F.try_element_at(begun, F.lit(-1)))
    version = F.col("_now.version.content_item_id")
    return found.select(
        "activity_id", "student_id", "item_position", "content_item_id", "content_item_name", "timestamp_created",
        version.alias("in_force_id"), F.col("_now.last_modified").alias("in_force_since"), F.col("_now.version.key").alias("in_force_key"),
        (F.col("content_item_id") != version).alias("outdated"),
    )


def check_answer_keys(responses: DataFrame, item_versions: DataFrame) -> DataFrame:
    """Per item version, its declared answers beside the answers that earned full credit.

    Answers are compared in canonical form, in which choice order counts only for versions
    without an order-free type. Null, empty and omitted answers are left out; versions without
    a positive maximum have no observed answers. ``conflicting`` marks versions with more
    than one answer in all.
    """
    content = lowered_content(item_versions)
    versions = content.groupBy(*VERSION_KEY).agg(F.max("max_points").alias("_full")).join(
        rollup_interaction_types(item_versions).select(*VERSION_KEY, "sort_choices"), VERSION_KEY
    )

    def answer(c: str) -> Column:
        return F.when(F.col("sort_choices") > 0, canonical_response(c)).otherwise(canonical_response(c, re_order=False))

    declared = content.select(*VERSION_KEY, "correct_answer").distinct().join(versions, VERSION_KEY).select(
        *VERSION_KEY, answer("correct_answer").alias("answer"), F.lit(True).alias("declared"),
        F.lit(None).cast("bigint").alias("student_id"), F.lit(None).cast("timestamp_ntz").alias("at"),
    )
    observed = (
        lowered_content(responses)
        .join(versions.where(F.col("_full") != 0), VERSION_KEY)
        .where(F.col("item_score") >= F.col("_full"))
        .select(*VERSION_KEY, answer("raw_response").alias("answer"), F.lit(False).alias("declared"),
                "student_id", F.col("item_submitted_timestamp").alias("at"))
    )
    answers = declared.unionByName(observed).where(~F.col("answer").isin("", OMIT_CODE)).groupBy(*VERSION_KEY, "answer").agg(
        F.max("declared").alias("declared"),
        F.count_distinct("student_id").alias("students"),
        F.min("at").alias("first_date"),
        F.max("at").alias("last_date"),
    )
    several = F.count("*").over(Window.partitionBy(*VERSION_KEY)) > 1
    return answers.withColumn("conflicting", several)
