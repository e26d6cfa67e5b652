"""Quality classifier that combines a document's own evidence with what is known of its site.

A logistic model on word and character features gives the evidence of a document. The mean
quality of hosts and of paths within hosts is estimated by empirical Bayes: a path with few
documents is shrunk toward its host, a host toward the corpus, each by a strength estimated
from how much such groups really differ. The posterior of a document adds the evidence to
the log odds of its path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examflow.llm.tables import stored

_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_DIGITS = b"0123456789"


def _level(part: int, whole: int) -> int:
    """Share on a coarse logarithmic scale: 0 for none, then one more per doubling from 1/64 on."""
    return 0 if part * 64 < max(1, whole) else int(part * 64 / max(1, whole)).bit_length()


def features(text: str | None) -> set[bytes]:
    """Distinct lower-case words of the whole text, and levels of punctuation, capitals, digits, length and repetition."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.lower().translate(_TO_SPACE).split()
    found = set(words)
    size = len(raw)
    found.add(b"=size:%d" % len(words).bit_length())
    found.add(b"=distinct:%d" % (8 * len(found) // (len(words) + 1)))
    found.add(b"=upper:%d" % _level(size - len(raw.translate(None, _UPPER)), size))
    found.add(b"=digit:%d" % _level(size - len(raw.translate(None, _DIGITS)), size))
    found.add(b"=mark:%d" % _level(size - len(raw.translate(None, _PUNCTUATION)), size))
    found.update(b"=%c:%d" % (c, _level(raw.count(c), len(words))) for c in _PUNCTUATION if c in raw)
    return found


@dataclass(frozen=True)
class QualityModel:
    """Weights of the selected features, and the intercept."""

    weights: dict[bytes, float]
    intercept: float

    def log_odds(self, text: str | None) -> float:
        return self.intercept + sum(self.weights[f] for f in features(text) & self.weights.keys())


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Ridge-penalised logistic regression by accelerated gradient steps; both classes weigh the same."""
    weight = np.where(y, 0.5 / max(1, y.sum()), 0.5 / max(1, (~y).sum()))
    step = 4 / (np.einsum("ij,ij,i->", x, x, weight) + 1)
    beta, ahead, bias, bias_ahead = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 0.0, 0.0
    for i in range(rounds):
        error = weight * (1 / (1 + np.exp(-np.clip(x @ ahead + bias_ahead, -30, 30))) - y)
        new, new_bias = ahead - step * (x.T @ error + penalty * ahead), bias_ahead - step * error.sum()
        pull = i / (i + 3)
        ahead, bias_ahead = new + pull * (new - beta), new_bias + pull * (new_bias - bias)
        beta, bias = new, new_bias
    return beta, float(bias)


def fit(
    docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, most_features: int = 400, penalty: float = 1e-4,
    text: str = "text", doc_id: str = "doc_id", label: str = "label",
) -> QualityModel:
    """Fit the document model on at most ``most_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and a boolean ``label``, true for documents to keep. Only the features
    that tell the classes apart best reach the fit. With no labels, or labels of one class,
    the model has no evidence and every document gets log odds of 0.
    """
    labelled = labels.where(F.col(label).isNotNull()).select(F.col(doc_id).alias("_id"), F.col(label).alias("_label")).distinct()
    share = min(1.0, 1.2 * most_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # Ordered by the hash, so a rerun takes the same documents.
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(most_rows)
    sample = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(features(t.as_py())) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.binary()))], names=["y", "f"])

    rows = stored(sample.select("_text", "_label").mapInArrow(run, "y boolean, f array<binary>"))
    good, bad = rows.agg(F.count_if("y"), F.count_if(~F.col("y"))).first()
    if not good or not bad:
        return QualityModel({}, 0.0)
    counts = rows.select("y", F.explode("f").alias("f")).groupBy("f").agg(F.count_if("y").alias("a"), F.count_if(~F.col("y")).alias("b"))
    gap = F.abs(F.col("a") / F.lit(good) - F.col("b") / F.lit(bad))
    noise = F.sqrt((F.col("a") + F.col("b") + 1) / F.lit(float(good + bad)) * (1 / good + 1 / bad))
    best = [r.f for r in counts.where("a + b >= 3").orderBy((gap / noise).desc(), "f").limit(most_features).select("f").collect()]
    place = {bytes(f): i for i, f in enumerate(best)}
    kept = rows.select("y", F.array_intersect("f", F.array(*[F.lit(bytes(f)) for f in best]).cast("array<binary>")).alias("f")).collect()
    x, y = np.zeros((len(kept), len(place))), np.array([r.y for r in kept], dtype=bool)
    for i, row in enumerate(kept):
        x[i, [place[bytes(f)] for f in row.f]] = 1
    beta, bias = fit_logistic(x, y, penalty)
    return QualityModel(dict(zip(place, beta.tolist(), strict=True)), bias)


def score(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``evidence``, the log odds that the text alone gives; the text itself is dropped."""
    kept = [c for c in docs.columns if c not in (text, "evidence")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [model.log_odds(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(evidence, pa.float64())], names=[*kept, "evidence"])

    source = docs.select(text, *kept)
    return source.mapInArrow(run, source.select(*kept).schema.add("evidence", "double"))


def _strength(groups: DataFrame, rate: Column, expected: Column) -> float:
    """Pseudo-documents of the prior, by the method of moments: few if groups differ much, many if hardly."""
    spread, noise, n = groups.agg(
        F.coalesce(F.sum(F.col("n") * (rate - expected) ** 2), F.lit(0.0)),
        F.coalesce(F.sum(expected * (1 - expected)), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0)),
    ).first()
    between = max((spread - noise) / max(n, 1), 1e-4)
    return min(max(0.25 / between, 5.0), 2500.0)


def site_rates(scored: DataFrame, host: str, path: str) -> DataFrame:
    """Shrunken share of good documents per host and path (``host_rate``, ``path_rate``) and overall (``rate``)."""
    good = 1 / (1 + F.exp(-F.col("evidence")))
    paths = stored(scored.groupBy(F.col(host).alias("_host"), F.col(path).alias("_path")).agg(F.sum(good).alias("good"), F.count("*").alias("n")))
    good_all, n_all = paths.agg(F.coalesce(F.sum("good"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    rate = (good_all + 1) / (n_all + 2)
    hosts = stored(paths.groupBy("_host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")))
    strength = _strength(hosts, F.col("good") / F.col("n"), F.lit(rate))
    hosts = hosts.select(F.col("_host").alias("_h"), ((F.col("good") + strength * rate) / (F.col("n") + strength)).alias("host_rate"))
    joined = stored(paths.join(hosts, F.col("_host").eqNullSafe(F.col("_h"))).drop("_h"))
    strength = _strength(joined, F.col("good") / F.col("n"), F.col("host_rate"))
    return joined.select(
        "_host", "_path", F.lit(rate).alias("rate"), "host_rate",
        ((F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate"),
    )


def _posterior(scored: DataFrame) -> DataFrame:
    """Add the rates of each row's site and ``quality``, the posterior probability that the document is good."""
    sites = site_rates(scored, "_site", "_part")
    joined = scored.join(sites, F.col("_site").eqNullSafe(F.col("_host")) & F.col("_part").eqNullSafe(F.col("_path")))
    prior = F.log(F.col("path_rate") / (1 - F.col("path_rate"))) - F.log(F.col("rate") / (1 - F.col("rate")))
    return joined.withColumn("quality", 1 / (1 + F.exp(-(F.col("evidence") + prior))))


def classify(
    docs: DataFrame, model: QualityModel, host: str = "source", path: str = "lang", least: float = 0.5,
    text: str = "text", doc_id: str = "doc_id",
) -> DataFrame:
    """Judge every document.

    Returns one row per input row: the id, ``evidence`` (log odds of the text), ``host_rate``,
    ``path_rate``, ``quality`` (posterior probability) and ``keep`` (at least ``least``). Null
    hosts and paths form groups of their own; a null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), F.col(host).alias("_site"), F.col(path).alias("_part"))
    judged = _posterior(stored(score(rows, model, "_text")))
    return judged.select(F.col("_id").alias(doc_id), "evidence", "host_rate", "path_rate", "quality", (F.col("quality") >= least).alias("keep"))


def keep_good(
    docs: DataFrame, model: QualityModel, host: str = "source", path: str = "lang", least: float = 0.5, text: str = "text"
) -> DataFrame:
    """The rows of ``docs``, all columns, that ``classify`` would keep."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text"), F.col(host).alias("_site"), F.col(path).alias("_part"))
    return _posterior(stored(score(rows, model, "_text"))).where(F.col("quality") >= least).select("_row.*")
