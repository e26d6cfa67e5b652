"""Near-duplicate documents and repeated lines against brute force. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from pathlib import Path

from pyspark.sql import functions as F

from corpus_pipeline import drop_repeated_lines
from examflow.llm import ngram_join
from examflow.llm.components import closest_pivots, connected_components
from examflow.llm.ngram_join import near_duplicates


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_join_finds_every_link(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one  TWO", "a b c d e", "a b c d e f"]
    for _ in range(60):
        words = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([6, 9, 20, 40, 90, 200, 400, 900]))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(5)):  # copies with edits around the threshold
            edited = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                edited[rng.randrange(len(edited))] = f"x{rng.randrange(9999)}"
            texts.append(" ".join(edited))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_join_counts_all_links(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(300):  # copies of one text with edits, some of them too far from one another
        edited = list(base)
        for _ in range(rng.randrange(5)):
            edited[rng.randrange(len(edited))] = f"x{rng.randrange(9)}"
        texts.append(" ".join(edited))
    sets = [shingles(t) for t in texts]
    others = {frozenset(s) for s in sets}
    expected = {i: sum(s != o and 100 * len(s & o) >= 75 * len(s | o) for o in others) for i, s in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in near_duplicates(docs).collect()} == expected


def test_join_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:], strict=False)) + [(500, 500), (None, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges).collect()}
    assert found == dict.fromkeys(ids, 0) | {500: 500}


def test_copies_leave_no_short_lines(spark):
    text = "Opening hours\n---\nMonday to Friday\n\nThe museum shows paintings, maps and instruments from three centuries of trade"
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i in range(3)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumn("text", F.concat("text", F.lit("\n"), F.repeat(F.lit("="), F.col("doc_id").cast("int"))))
    kept = drop_repeated_lines(spark, docs, "").collect()
    assert [(r.doc_id, r.text) for r in kept] == [(0, text + "\n")]


def test_pairs_with_pivots_never_outnumber_nodes(spark):
    rng = random.Random(11)
    rows = [(bucket, node, node) for node in range(300) for bucket in rng.sample(range(60), 20)]
    pairs = closest_pivots(spark.createDataFrame(rows, "bucket long, node long, root long"), 0)
    assert 150 <= pairs.count() <= 300


def _compared(monkeypatch, module, step, search):
    """How many pairs ``search`` hands to ``step`` of ``module``."""
    counts, original = [], getattr(module, step)

    def counted(pairs, nodes, percent):
        counts.append(pairs.count())
        return original(pairs, nodes, percent)

    monkeypatch.setattr(module, step, counted)
    search()
    return sum(counts)


def test_a_group_of_near_copies_takes_few_comparisons_of_texts(spark, monkeypatch):
    # Random words, made up for the test: copies of one text, most of them similar to only a part of the others.
    rng = random.Random(13)
    words = [str(rng.randrange(10**6)) for _ in range(150)]
    texts = []
    for i in range(600):
        edited = list(words)
        for _ in range(1 + i % 3):
            edited[rng.randrange(len(edited))] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(edited))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert _compared(monkeypatch, ngram_join, "_likely", lambda: ngram_join.near_duplicates(docs)) < 4 * len(texts)
