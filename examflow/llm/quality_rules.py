"""Heuristic quality rules kept as a bitmask ledger.

Every rule is evaluated once per document. The ledger stores what was measured and one
failure bit per rule, so a policy (a named set of rules) is applied, compared and ablated
later without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"

# Rule name and the SQL condition under which a document fails it, in bit order. New rules go last.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbol_noise": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "shouting": "word_chars >= 40 AND 2 * n_capitals > word_chars",
    "long_words": "word_chars > 40 * n_words",
}

# Rules that decide in each version of the policy.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("too_few_words", "repeated_windows"),
    "v2": tuple(RULES),
}


@dataclass(frozen=True)
class Policy:
    """A set of rules as a bitmask."""

    name: str
    mask: int

    @classmethod
    def named(cls, name: str) -> Policy:
        return cls(name, sum(1 << list(RULES).index(rule) for rule in POLICIES[name]))


def _repeat_words(words: str) -> str:
    """SQL for the number of words inside five-word windows that occur more than once.

    Each step is bound to a lambda variable, so it is computed once per text. Only texts with
    a repeated window sort their windows; the covered words are then counted from the
    distances between neighbouring repeated windows.
    """
    covered = (
        "aggregate(transform(p, (x, i) -> least(5, coalesce(get(p, i + 1) - x, 5))), 0, (s, x) -> s + x)"
    )
    positions = (
        "sort_array(transform(filter(s, (x, i) -> x.h <=> get(s, i - 1).h OR x.h <=> get(s, i + 1).h), x -> x.i))"
    )
    in_sorted = f"transform(array({positions}), p -> {covered})[0]"
    in_windows = (
        "CASE WHEN size(array_distinct(w)) = size(w) THEN 0 ELSE "
        f"transform(array(sort_array(transform(w, (h, i) -> struct(h, i)))), s -> {in_sorted})[0] END"
    )
    windows = "transform(sequence(0, size(h) - 5), i -> xxhash64(h[i], h[i + 1], h[i + 2], h[i + 3], h[i + 4]))"
    in_hashes = f"CASE WHEN size(h) < 6 THEN 0 ELSE transform(array({windows}), w -> {in_windows})[0] END"
    return f"transform(array(transform({words}, x -> xxhash64(x))), h -> {in_hashes})[0]"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements of a text; a null text counts as empty.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts words
    in five-word windows found at least twice, ``n_dup_lines`` lines with a word that equal an
    earlier line.
    """
    content = f"coalesce(`{text}`, '')"
    words = f"filter(split({content}, '{SPACE}+'), x -> x != '')"
    measured = F.expr(
        f"transform(array({words}), v -> struct(CAST(size(v) AS BIGINT) AS n_words, "
        f"CAST({_repeat_words('v')} AS BIGINT) AS n_repeat_words))[0]"
    )
    lines = F.expr(
        f"transform(array(filter(split({content}, '\\n'), x -> x RLIKE '[^ \\\\x09-\\\\x0D]')), "
        "l -> struct(CAST(size(l) AS BIGINT) AS n_lines, CAST(size(l) - size(array_distinct(l)) AS BIGINT) AS n_dup_lines))[0]"
    )
    value = F.coalesce(F.col(text), F.lit(""))
    length = F.char_length(value)
    return (
        docs.withColumns({"_words": measured, "_lines": lines})
        .withColumns(
            {
                "n_words": F.col("_words.n_words"),
                "word_chars": F.char_length(F.translate(value, " \t\n\x0b\x0c\r", "")).cast("long"),
                "n_symbols": (length - F.char_length(F.translate(value, SYMBOLS, ""))).cast("long"),
                "n_lines": F.col("_lines.n_lines"),
                "n_dup_lines": F.col("_lines.n_dup_lines"),
                "n_repeat_words": F.col("_words.n_repeat_words"),
                "n_capitals": (length - F.char_length(F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).cast("long"),
            }
        )
        .drop("_words", "_lines")
    )


MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"]


def ledger(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: id, measurements and ``failures``, the bits of the rules it fails.

    Repeated rows each get a row; columns other than the id and the text play no part.
    """
    bits = [F.when(F.expr(failed), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    failures: Column = sum(bits[1:], bits[0])
    measured = measure(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")), "_text")
    return measured.select(F.col("_id").alias(doc_id), *MEASUREMENTS, failures.alias("failures"))


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a document fails none of the policy's rules."""
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(ledger_rows: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it and documents that only it rejects.

    The ledger is first counted per distinct mask, at most one row per combination of rules.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failed")
    masks = ledger_rows.groupBy(failed).agg(F.count("*").alias("n"))
    names = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, name in enumerate(RULES)])
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        masks.withColumn("r", F.explode(names))
        .where(F.col("r.bit").bitwiseAND(F.lit(policy.mask)) != 0)
        .groupBy(F.lit(policy.name).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this_rule"),
        )
    )
