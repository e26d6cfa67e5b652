"""Toxicity classifier whose scores do not depend on which group of people a text mentions.

A logistic model on words and word beginnings is fitted on labelled texts. Each labelled sentence
that mentions a group is also read with the mention swapped for every other group of its
list, and the fit is penalised for each change of the score. A group that happens to be
mentioned more often in toxic texts therefore gets no weight of its own, so neutral
mentions of it are not mistaken for toxicity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from examflow.llm.tables import stored

WORD = re.compile(r"[^\W_]+")
SENTENCE = re.compile(r"[^.!?\n]+")
# Lengths of word beginnings; they let inflected forms of a word share evidence.
BEGINNINGS = (4, 5, 6)

# Words that name groups of people; those of one list can take each other's place in a sentence.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("people", "women", "men", "girls", "boys", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "african", "hispanic", "european"),
    ("gay", "straight", "lesbian", "bisexual", "heterosexual"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
)


def features(text: str | None) -> tuple[set[str], ...]:
    """Distinct lower-case words of the whole text, and the distinct beginnings of longer words, by length."""
    words = set(WORD.findall((text or "").lower()))
    return words, *({w[:n] for w in words if len(w) > n} for n in BEGINNINGS)


def _named(found: Sequence[set[str]]) -> set[str]:
    return {f"{kind}:{part}" for kind, parts in enumerate(found) for part in parts}


def swapped_sentences(text: str | None, terms: Sequence[Sequence[str]]) -> Iterator[tuple[set[str], set[str]]]:
    """Features that each sentence with a group term loses and gains when the term is swapped for another of its list."""
    lists = {t: own for own in terms for t in own}
    for sentence in SENTENCE.findall((text or "").lower()):
        words = set(WORD.findall(sentence))
        before = None
        for term in sorted(words & lists.keys()):
            before = before or _named(features(sentence))
            for other in lists[term]:
                if other != term:
                    after = _named(features(" ".join(words - {term} | {other})))
                    yield before - after, after - before


@dataclass(frozen=True)
class ToxicityModel:
    """Weight per word and per beginning of each length, and the intercept."""

    weights: tuple[dict[str, float], ...]
    intercept: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        total = self.intercept
        for parts, weights in zip(features(text), self.weights, strict=True):
            total += sum(weights[p] for p in sorted(parts & weights.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_paired(
    rows: Sequence[Sequence[int]], toxic: np.ndarray, pairs: Sequence[tuple[Sequence[int], Sequence[int]]], width: int,
    ridge: float, fairness: float, rounds: int = 500,
) -> tuple[np.ndarray, float]:
    """Logistic regression with a ridge penalty and one on the squared score change of every pair.

    ``rows`` lists the features of each text, ``pairs`` those that a swap takes away and adds. Both
    classes weigh the same. Accelerated gradient steps; the step follows from a bound on the curvature.
    """
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.fromiter((c for r in rows for c in r), np.int64, len(owner))
    changed = [([-1.0] * len(lost) + [1.0] * len(gained), [*lost, *gained]) for lost, gained in pairs]
    pair = np.repeat(np.arange(len(pairs)), [len(c) for _, c in changed])
    sign = np.fromiter((s for signs, _ in changed for s in signs), float, len(pair))
    moved = np.fromiter((c for _, own in changed for c in own), np.int64, len(pair))
    share = fairness / max(1, len(pairs))

    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    step = 1 / ((weight[owner].sum() + 1) / 4 + ridge + share * len(pair))
    beta, ahead, bias, bias_ahead = np.zeros(width), np.zeros(width), 0.0, 0.0
    for i in range(rounds):
        scores = np.bincount(owner, ahead[column], len(rows)) + bias_ahead
        error = weight * (1 / (1 + np.exp(-np.clip(scores, -30, 30))) - toxic)
        change = np.bincount(pair, sign * ahead[moved], len(pairs))
        slope = np.bincount(column, error[owner], width) + ridge * ahead + share * np.bincount(moved, sign * change[pair], width)
        new, new_bias = ahead - step * slope, bias_ahead - step * error.sum()
        pull = i / (i + 3)
        ahead, bias_ahead = new + pull * (new - beta), new_bias + pull * (new_bias - bias)
        beta, bias = new, new_bias
    return beta, float(bias)


def fit(
    docs: DataFrame, labels: DataFrame, terms: Sequence[Sequence[str]] = IDENTITY_TERMS, most_rows: int = 12_000, most_features: int = 1_000,
    ridge: float = 1.0, fairness: float = 1.0, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
) -> ToxicityModel:
    """Fit on at most ``most_rows`` labelled documents, the first by a hash of their id.

    ``labels`` has the id and a label of 1 (toxic) or 0; null labels are left out. The ``most_features`` features
    that tell the classes apart best enter the fit, and every feature that a swap of group terms changes. ``ridge`` is a prior
    of fixed strength, so its weight falls as labels grow.
    Without labels, or with labels of one class only, every text scores 0.5.
    """
    labelled = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), (F.col(label) == 1).alias("_toxic")).distinct()
    chosen = labelled.orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(most_rows)
    sample = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            found = [sorted(_named(features(t))) for t in texts]
            swaps = [[{"lost": sorted(lost), "gained": sorted(gained)} for lost, gained in swapped_sentences(t, terms)] for t in texts]
            kind = pa.list_(pa.struct([("lost", pa.list_(pa.string())), ("gained", pa.list_(pa.string()))]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.string())), pa.array(swaps, kind)], names=["y", "f", "swaps"])

    rows = stored(sample.select("_text", "_toxic").mapInArrow(run, "y boolean, f array<string>, swaps array<struct<lost: array<string>, gained: array<string>>>"))
    bad, good = rows.agg(F.count_if("y"), F.count_if(~F.col("y"))).first()
    if not bad or not good:
        return ToxicityModel(tuple({} for _ in range(1 + len(BEGINNINGS))), 0.0)
    counts = rows.select("y", F.explode("f").alias("f")).groupBy("f").agg(F.count_if("y").alias("a"), F.count_if(~F.col("y")).alias("b"))
    gap = F.abs(F.col("a") / F.lit(bad) - F.col("b") / F.lit(good))
    noise = F.sqrt((F.col("a") + F.col("b") + 1) / F.lit(float(good + bad)) * (1 / good + 1 / bad))
    best = {r.f for r in counts.where("a + b >= 3").orderBy((gap / noise).desc(), "f").limit(most_features).select("f").collect()}
    swaps = rows.select(F.explode("swaps").alias("s")).groupBy("s").count().orderBy(F.desc("count"), "s").limit(most_rows).collect()
    place = {f: i for i, f in enumerate(sorted(best.union(*(set(s.s.lost) | set(s.s.gained) for s in swaps))))}
    wanted = rows.sparkSession.sparkContext.broadcast(frozenset(place))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[f for f in own if f in wanted.value] for own in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.list_(pa.string()))], names=["y", "f"])

    kept = rows.select("y", "f").mapInArrow(keep, "y boolean, f array<string>").collect()
    kept.sort(key=lambda r: (r.y, r.f))
    pairs = [([place[f] for f in s.s.lost], [place[f] for f in s.s.gained]) for s in swaps]
    beta, bias = fit_paired([[place[f] for f in r.f] for r in kept], np.array([r.y for r in kept]), pairs, len(place), ridge / len(kept), fairness)
    weights: tuple[dict[str, float], ...] = tuple({} for _ in range(1 + len(BEGINNINGS)))
    for name, i in place.items():
        kind, _, part = name.partition(":")
        weights[int(kind)][part] = float(beta[i])
    return ToxicityModel(weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: the id, ``score`` (probability from 0 to 1 that the text is toxic) and ``predicted``
    (1 from 0.5 on). A null text scores like an empty one; only the text counts, other columns are ignored.
    """
    rows = docs.select(F.col(text).alias("_text"), F.col(doc_id).alias("_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch.column(0)])
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))], names=["_id", "score", "predicted"])

    scored = rows.mapInArrow(run, rows.select("_id").schema.add("score", "double").add("predicted", "integer"))
    return scored.withColumnRenamed("_id", doc_id)
