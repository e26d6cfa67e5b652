"""Text column expressions.

All are built from Spark built-ins so that they compile into whole-stage code and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_OUTER_SPACE = r"^\s+|\s+$"
_ALL_DIGITS = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, tabs and newlines included (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def is_all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else; null for null."""
    return _col(c).rlike(_ALL_DIGITS)


def canonical_response(c: Column | str, re_order: bool = True) -> Column:
    """Canonical form of a response or key string.

    Parts are separated by ``|`` and choices by ``,``. Each choice is trimmed, a single
    ASCII letter becomes its alphabet number (``a`` or ``A`` is ``1``), repeated choices
    are removed, and with ``re_order`` the choices of a part are sorted as text
    (``10`` sorts before ``2``); otherwise first-seen order is kept. Null stays null.
    """
    def letter_or_self(t: Column) -> Column:
        code = F.ascii(t)
        single_letter = (F.length(t) == F.lit(1)) & (code.between(65, 90) | code.between(97, 122))
        return F.when(single_letter, (F.ascii(F.lower(t)) - F.lit(96)).cast("string")).otherwise(t)

    def part(p: Column) -> Column:
        trimmed = F.transform(F.split(p, ",", -1), strip_ws)
        choices = F.array_distinct(F.transform(trimmed, letter_or_self))
        if re_order:
            # Choices are never null, so the built-in ascending sort is plain text order.
            choices = F.sort_array(choices)
        return F.array_join(choices, ",")

    parts = F.transform(F.split(_col(c), r"\|", -1), part)
    return strip_ws(F.array_join(parts, "|"))


def score_text(c: Column | str) -> Column:
    """Shortest decimal text of a number: ``1`` rather than ``1.0``, ``0.5`` stays ``0.5``."""
    x = _col(c)
    integral = (x == F.floor(x)) & (F.abs(x) < F.lit(1e15))
    return F.when(integral, x.cast("bigint").cast("string")).otherwise(x.cast("string"))


def to_integer_if_digits(c: Column | str) -> Column:
    """The value as a 64-bit integer when it is all ASCII digits and fits, else null."""
    x = _col(c)
    return F.when(is_all_digits(x), x.try_cast("bigint"))
