"""Named conditions and constants shared by the rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sequence types of practice banks, which have no fixed length.
BANK_SEQUENCE_TYPES = ("qbank", "adaptive-qbank", "test.qbank")

# Sitting statuses that mean the sitting was finished ("4" is the numeric code for completed).
COMPLETED_STATUSES = ("completed", "4")

# Interaction types whose choices carry no order, so responses and keys are sorted before comparing.
ORDER_FREE_TYPES = (
    "bowtie",
    "cloze-drag-drop",
    "cloze-dropdown",
    "cloze-dropdown-rationale",
    "cloze-dropdown-table",
    "drag-drop-rationale",
    "hot-text",
    "hot-text-table",
    "matrix-multiple-select",
    "multi-select",
    "multiple-response-grouping",
    "multiple-select",
    "multiple-select-n",
    "multiple-select-sata",
)

RESPONDED = "responded"
OMITTED = "omitted"
NOT_REACHED = "not-reached"

# Code used for an omitted response inside the response column.
OMIT_CODE = "0"


def attempted_expr(response: str = "raw_response") -> Column:
    """A row is attempted when its response is neither null nor the omission code."""
    r = F.col(response)
    return r.isNotNull() & (r != F.lit(OMIT_CODE))


def is_bank_sitting(sequence_type: str = "sequence_type") -> Column:
    return F.coalesce(F.col(sequence_type).isin(*BANK_SEQUENCE_TYPES), F.lit(False))


def is_completed(status: str = "status") -> Column:
    return F.coalesce(F.col(status).isin(*COMPLETED_STATUSES), F.lit(False))


def is_deleted_sitting(status: str = "status", template_name: str = "template_name") -> Column:
    """Reset sittings, and sittings on a deleted form: a name holding a digit and ending in ``_d``."""
    name = F.col(template_name)
    deleted_form = name.rlike("[0-9]") & name.endswith("_d")
    return F.coalesce((F.col(status) == F.lit("reset")) | deleted_form, F.lit(False))


def is_true(c: Column) -> Column:
    """Null-safe truth: a null condition counts as false."""
    return F.coalesce(c, F.lit(False))
