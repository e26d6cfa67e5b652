"""Quality classifier on labelled texts. The texts are made up for the test."""

from __future__ import annotations

from examflow.llm import quality_classifier

SCHEMA = "doc_id long, text string, source string, lang string, keep string"


def corpus():
    good = [(i, f"the river flows past house {i} and the old mill", "a", "en", "x") for i in range(60)]
    bad = [(100 + i, f"CLICK!!! win $$$ {i} now!!! free free free", "b", "en", None) for i in range(60)]
    return good + bad


def test_bad_documents_go_and_reruns_agree(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    labels = spark.createDataFrame([(i, i < 100) for i, *_ in corpus() if i % 3], "doc_id long, label boolean")
    models = [quality_classifier.fit(docs.repartition(n), labels.repartition(n), most_rows=50) for n in (1, 7)]
    assert models[0].weights.keys() == models[1].weights.keys()
    kept = quality_classifier.keep_good(docs, models[0])
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(60))


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None, None, None, None), (2, "", "a", None, None), (2, "", "a", None, None), (None, "word " * 50_000, "a", "en", None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = quality_classifier.fit(docs, spark.createDataFrame([], "doc_id long, label boolean"))
    found = quality_classifier.classify(docs, model).collect()
    assert len(found) == 4 and all(r.evidence == 0 and 0 < r.quality < 1 for r in found)
    assert quality_classifier.classify(docs.limit(0), model).collect() == []
