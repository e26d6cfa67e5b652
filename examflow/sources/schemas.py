"""Declared schemas of the exam-delivery tables.

Every reader in the package applies one of these instead of inferring types, so a
changed upstream export fails loudly at load time rather than deep inside a rule.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``name TYPE, ...`` pairs; built without a session so the module imports anywhere."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ITEM_EVENTS = _schema(
    "event_id BIGINT, activity_id BIGINT, section_id BIGINT, parent_instance_id BIGINT, item_id BIGINT, "
    "item_name STRING, position INT, scorable INT, event_type STRING, event_timestamp TIMESTAMP_NTZ, "
    "is_submitted INT, time_test_total BIGINT, item_scored_response INT, choice_native_position STRING, "
    "item_score DOUBLE, is_reviewed INT, time_review_total BIGINT, time_explanation_total BIGINT"
)

RESPONSES = _schema(
    "source_system STRING, history_db_id INT, student_id BIGINT, activity_id BIGINT, item_position INT, "
    "section_title STRING, item_section_position INT, content_item_id BIGINT, content_item_name STRING, "
    "interaction_type STRING, milliseconds_used BIGINT, is_scored INT, scored_response INT, "
    "raw_response STRING, item_status STRING, field_test STRING, item_score DOUBLE, "
    "item_submitted_timestamp TIMESTAMP_NTZ, is_reviewed INT, milliseconds_review_total BIGINT, "
    "milliseconds_review_explanation BIGINT"
)

SITTINGS = _schema(
    "activity_id BIGINT, source_system STRING, history_db_id INT, student_id BIGINT, enrollment_id BIGINT, "
    "template_id BIGINT, template_name STRING, sequence_title STRING, sequence_type STRING, "
    "timestamp_created TIMESTAMP_NTZ, timestamp_completed TIMESTAMP_NTZ, tutor_mode BOOLEAN, status STRING"
)

SECTION_STARTS = _schema("activity_id BIGINT, section_id BIGINT, section_index INT, section_title STRING")

SITTING_EVENTS = _schema("event_id BIGINT, activity_id BIGINT, event_type STRING, event_timestamp TIMESTAMP_NTZ")

PURCHASES = _schema(
    "enrollment_id BIGINT, person_id BIGINT, product_id BIGINT, transaction_code INT, purchased_at TIMESTAMP_NTZ"
)

PERSON_EMAILS = _schema("person_id BIGINT, list_index INT, email STRING")

PRODUCTS = _schema("product_id BIGINT, program_id BIGINT, product_subtype STRING, product_name STRING")

PROGRAMS = _schema("program_id BIGINT, short_name STRING, program_name STRING")

ITEM_VERSIONS = _schema(
    "source_system STRING, content_item_id BIGINT, content_item_name STRING, content_item_type STRING, "
    "interaction_type_tag STRING, count_choices INT, correct_answer STRING, max_points DOUBLE, "
    "last_modified TIMESTAMP_NTZ"
)

ITEM_TAG_LINKS = _schema("item_id BIGINT, tag_id INT, tag_name STRING")

FORM_SPECS = _schema(
    "template_id BIGINT, template_name STRING, num_questions INT, response_threshold DOUBLE, minutes_allowed INT"
)

SCHEMAS: dict[str, T.StructType] = {
    "item_events": ITEM_EVENTS,
    "responses": RESPONSES,
    "sittings": SITTINGS,
    "section_starts": SECTION_STARTS,
    "sitting_events": SITTING_EVENTS,
    "purchases": PURCHASES,
    "person_emails": PERSON_EMAILS,
    "products": PRODUCTS,
    "programs": PROGRAMS,
    "item_versions": ITEM_VERSIONS,
    "item_tag_links": ITEM_TAG_LINKS,
    "form_specs": FORM_SPECS,
}
