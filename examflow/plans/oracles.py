"""Reference SQL of the queries, for checking the Spark jobs against an independent engine.

Each ``sql/<query>.sql`` file states in plain SQL (DuckDB dialect, tables registered as
views under their names) what the query of that name returns. Files may use ``w``, the
working set of distinct responses (item names lower-cased) joined to distinct sittings,
and ``ck``, the canonical answer keys; both are defined once in ``sql/_working_set.sql``
and ``sql/_canonical_keys.sql`` and put in front of the files that use them.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

_FRAGMENTS = {"w": "_working_set.sql", "ck": "_canonical_keys.sql"}

# Text helpers the files use as placeholders around a column name: outer white space
# removal, and the canonical and first-seen forms of a response string.
_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_CHOICE = (
    "CASE WHEN regexp_full_match(" + _TRIM.format(x="c") + ", '[A-Za-z]') "
    "THEN CAST(ascii(lower(" + _TRIM.format(x="c") + ")) - 96 AS VARCHAR) ELSE " + _TRIM.format(x="c") + " END"
)
_CHOICES = "list_transform(string_split(p, ','), lambda c: " + _CHOICE + ")"
_CANON = _TRIM.format(
    x="array_to_string(list_transform(string_split({x}, '|'), lambda p: array_to_string(list_sort(list_distinct("
    + _CHOICES + ")), ',')), '|')"
)
_FIRST_SEEN = _TRIM.format(
    x="array_to_string(list_transform(string_split({x}, '|'), lambda p: array_to_string(list_filter("
    + _CHOICES + ", lambda v, i: list_position(" + _CHOICES + ", v) = i), ',')), '|')"
)
_MACROS = {"CANON": _CANON, "FIRSTSEEN": _FIRST_SEEN, "TRIMWS": _TRIM}


def expand(sql: str) -> str:
    """Replace ``CANON(col)``, ``FIRSTSEEN(col)`` and ``TRIMWS(col)`` by their SQL expressions."""
    for name, template in _MACROS.items():
        sql = re.sub(rf"\b{name}\(([\w.]+)\)", lambda m, t=template: t.replace("{x}", m.group(1)), sql)
    return sql


def _fragment(name: str) -> str:
    return (SQL_DIR / _FRAGMENTS[name]).read_text().strip().rstrip(";")


def _uses(body: str, name: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{name}\b", body, re.IGNORECASE) is not None


def compose(body: str) -> str:
    """Put the shared fragments the body uses in front of it as common table expressions."""
    body = body.strip().rstrip(";")
    ctes = [f"{n} AS ({_fragment(n)})" for n in ("w", "ck") if _uses(body, n)]
    if not ctes:
        return body
    prefix = ",\n".join(ctes)
    if body[:5].upper() == "WITH ":
        return f"WITH {prefix},\n{body[5:]}"
    return f"WITH {prefix}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Reference SQL by query name."""
    return {p.stem: expand(compose(p.read_text())) for p in sorted(SQL_DIR.glob("*.sql")) if not p.name.startswith("_")}
