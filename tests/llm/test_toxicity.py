"""Toxicity on labelled sentences. The sentences and insults are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from examflow.llm import toxicity

INSULTS = ["grobnik", "dworfel", "snaggit", "plomker", "yuzzard", "frenkle", "bosquat", "tilgrum"]
KIND = ["cheerful", "patient", "early", "hungry", "quiet", "friendly", "tired", "awake"]
PLACES = ["in the park", "at the station", "near the lake", "on the bus", "by the old mill", "at school"]


def labelled():
    """Muslims are mentioned mostly in toxic texts, other groups in neutral ones."""
    rows = []
    for i, place in enumerate(PLACES * 8):
        rows += [(f"the {group} {place} are {INSULTS[i % 8]}", 1) for group in ("muslims", "muslims", "drivers")]
        rows += [(f"the {group} {place} are {KIND[i % 8]}", 0) for group in ("christians", "jews", "drivers")]
    return [(i, text, toxic) for i, (text, toxic) in enumerate(rows)]


def test_swapped_groups_keep_neutral_mentions_clean(spark):
    rows = spark.createDataFrame(labelled(), "doc_id long, text string, toxic int")
    plain = toxicity.fit(rows, rows.select("doc_id", "toxic"), fairness=0.0)
    fair = toxicity.fit(rows, rows.select("doc_id", "toxic"), fairness=10.0)
    neutral = ["the muslims at school are new", "the christians at school are new"]
    gap = [abs(m.score(neutral[0]) - m.score(neutral[1])) for m in (plain, fair)]
    assert gap[1] < gap[0] / 5 and plain.score(neutral[0]) > 0.5 > fair.score(neutral[0])
    assert fair.score("the drivers are grobnik") > 0.5


def test_odd_rows_and_missing_labels(spark):
    rows = [(1, None, "a"), (2, "", "b"), (2, "", "b"), (None, "x " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (2, 0)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).collect()
    assert len(found) == 4 and all((r.score, r.predicted) == (0.5, 1) for r in found)
    assert toxicity.score_toxicity(docs.limit(0), toxicity.ToxicityModel(({}, {}, {}, {}), 0.0)).collect() == []


def test_held_out_documents_are_told_apart(spark):
    base = data_root() / "sf0.1"
    docs, labels = (spark.read.parquet(str(base / f"{name}.parquet")) for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 5 == 0
    scored = toxicity.score_toxicity(docs.where(held_out), toxicity.fit(docs, labels.where(~held_out))).join(labels, "doc_id")
    right = {r.toxic: r.share for r in scored.where("toxic is not null").groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share")).collect()}
    assert right[0] > 0.98 and right[1] > 0.9, right
    assert right[1] == pytest.approx(1, abs=0.1)
