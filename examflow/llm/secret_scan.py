"""Finding secrets in text: known shapes, and high-entropy strings by a sliding window.

Known shapes are assignments to secret-like names, access key ids and long hex strings.
Other candidates are long runs of key characters. A window slides over each candidate; as a
character enters or leaves, only its own count changes the entropy. A candidate is
reported when its densest window reaches the threshold of its character class, unless the
allow list knows it. Everything is built-in expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (
    r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]"""
    r"""|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# Shortest value of an assignment.
ASSIGNED_LENGTH = 12
# A match of these is at least 18 and 16 characters long; shorter runs hold no longer match.
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_STRING = "[0-9a-f]{16,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20

# Character classes of a candidate, tried in order, with the least entropy (bits) of its densest window.
CLASSES: tuple[tuple[str, float], ...] = (
    ("^[0-9A-Fa-f]+$", 3.2),
    ("^[A-Za-z]+$", 3.6),
    ("^[0-9a-z_-]+$", 3.7),
    ("^[0-9A-Z_-]+$", 3.7),
    ("", 3.9),
)
# Strings that look random but are no secrets: digits only, UUIDs, documentation samples, paths and slugs of words, joined capitalised words.
# Repeated groups are possessive: they keep no way back, so a match needs no more stack for a longer string.
ALLOWED: tuple[str, ...] = (
    "^[0-9_+/=-]+$",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "(?i)example|sample|placeholder|changeme|dummy",
    "^/?+(?:[A-Za-z]++[/_-])++[A-Za-z]*+[0-9]{0,4}$",
    "^[a-z]*+(?:[A-Z][a-z]++)++$",
)


@dataclass(frozen=True)
class Kind:
    """A kind of span: its name, pattern and, if the match alone does not decide, a test of the string ``m``."""

    name: str
    pattern: str
    test: str = "true"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _window_entropy() -> str:
    """SQL for the greatest entropy of a window of candidate ``m``.

    The state holds the characters of the window and the sum of c * log2(c) over their counts. A
    character that enters a window holding it k times adds (k+1)log2(k+1) - k log2(k); the
    oldest one, which leaves a full window, takes the like away. Entropy is log2(W) - sum / W.
    The work per character is constant, so the time grows with the length of the candidate.
    """

    def weight(count: str) -> str:
        return f"CASE WHEN {count} > 1 THEN ({count}) * log2({count}) ELSE 0D END"

    def change(inside: str, character: str) -> str:
        count = f"length({inside}) - length(replace({inside}, {character}, ''))"
        return f"({weight(f'{count} + 1')} - {weight(count)})"

    full = f"length(s.inside) = {WINDOW}"
    left = f"CASE WHEN {full} THEN substring(s.inside, 2) ELSE s.inside END"
    removed = f"CASE WHEN {full} THEN {change('substring(s.inside, 2)', 'substring(s.inside, 1, 1)')} ELSE 0D END"
    step = f"named_struct('inside', concat({left}, c), 'total', s.total - {removed} + {change(f'({left})', 'c')}, 'least', s.least)"
    least = f"CASE WHEN length(t.inside) = {WINDOW} THEN least(t.total, s.least) ELSE s.least END"
    merge = f"transform(array({step}), t -> named_struct('inside', t.inside, 'total', t.total, 'least', {least}))[0]"
    start = "named_struct('inside', '', 'total', 0D, 'least', 1e9D)"
    return f"aggregate(split(m, ''), {start}, (s, c) -> {merge}, s -> log2({WINDOW}D) - s.least / {WINDOW})"


def _entropy_test() -> str:
    allowed = " OR ".join(f"m RLIKE {_quoted(p)}" for p in ALLOWED)
    least = "CASE " + " ".join(f"WHEN m RLIKE {_quoted(p)} THEN {bits}D" for p, bits in CLASSES[:-1]) + f" ELSE {CLASSES[-1][1]}D END"
    return f"CASE WHEN {allowed} THEN false ELSE {_window_entropy()} >= {least} END"


BASE_KINDS = (
    Kind("assign", ASSIGNMENT, f"length(regexp_extract(m, {_quoted(ASSIGNMENT)}, 2)) >= {ASSIGNED_LENGTH}"),
    Kind("access", ACCESS_KEY),
    Kind("hex", HEX_STRING),
)
ENTROPY_KIND = Kind("entropy", CANDIDATE, _entropy_test())


def spans_of(kind: Kind, order: int, text: str) -> Column:
    """All matches of a kind as an array of (start, kind number, end, kind name), in code points, end exclusive.

    Matches are the strings found; the pieces between them give their places.
    """
    pattern = _quoted(kind.pattern)
    place = "s.at + length(get(p, s.i))"
    found = (
        f"CASE WHEN {kind.test} THEN concat(s.found, array(named_struct('start', {place}, 'kind', {order}, "
        f"'end', {place} + length(m), 'name', '{kind.name}'))) ELSE s.found END"
    )
    empty = "CAST(array() AS array<struct<start: int, kind: int, end: int, name: string>>)"
    walk = (
        f"aggregate(f, named_struct('at', 0, 'i', 0, 'found', {empty}), (s, m) -> "
        f"named_struct('at', {place} + length(m), 'i', s.i + 1, 'found', {found}), s -> s.found)"
    )
    return F.expr(
        f"transform(array(regexp_extract_all(`{text}`, {pattern}, 0)), f -> CASE WHEN size(f) = 0 THEN {empty} "
        f"ELSE transform(array(split(`{text}`, {pattern}, -1)), p -> {walk})[0] END)[0]"
    )


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, separated by commas."""
    return F.array_join(
        F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", s["name"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def scan_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Find secrets in every text.

    Returns one row per input row: the id, ``secrets`` (array of start, kind, end, name; in
    code points, end exclusive, by start) and ``known``, those of known shapes only. Matches of
    one kind do not overlap; spans of different kinds may. An entropy span that touches a
    span of a known shape is left out, as the secret is reported already. A null or empty
    text has no spans; repeated rows are scanned each; an empty table gives an empty one;
    other columns are ignored.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("_text"))
    rows = rows.withColumn("_known", F.concat(*[spans_of(kind, i, "_text") for i, kind in enumerate(BASE_KINDS)]))
    rows = rows.withColumn("_dense", spans_of(ENTROPY_KIND, len(BASE_KINDS), "_text"))
    new = F.filter("_dense", lambda d: ~F.exists("_known", lambda k: (k["start"] < d["end"]) & (d["start"] < k["end"])))
    return rows.select(
        F.col("_id").alias(doc_id), F.sort_array("_known").alias("known"), F.sort_array(F.concat("_known", new)).alias("secrets")
    )
