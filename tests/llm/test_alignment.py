"""Token alignment against a walk over both token lists. The texts are made up for the test."""

from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from examflow.llm import alignment
from examflow.llm.bpe import byte_characters

TEXTS = [
    "The quick brown fox jumps over 12345 lazy dogs.", "the quick the quick", "naïve 東京 😀😀 <|endoftext|> <s> <0x41>", "  two  spaces \n\n\ttabs",
    "", None, "under▁score", "a\x00b", "supercalifragilistic " * 300, "the quick the quick", "ÅΩ≈ç√∫˜µ≤ 한국어 ไทย", "=" * 5000, " " * 3000,
]


def brute_force(texts):
    import sentencepiece
    from tokenizers import Tokenizer

    folder, to_byte = os.environ["TOKENIZER_DIR"], byte_characters()
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def bytes_a(i):
        return bytes(to_byte[c] for c in one.id_to_token(i))

    def bytes_b(i):
        piece = other.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if other.is_byte(i) else piece.replace("▁", " ").encode()

    found, held = [], Counter()
    for text in texts:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        if not text or not b"".join(map(bytes_a, a)) == (" " + text).encode() == b"".join(map(bytes_b, b)):
            found.append((0, 0, [], []))
            continue
        groups, i, j = [], 0, 0
        while i < len(a):
            group, at_a, at_b = ([a[i]], [b[j]]), len(bytes_a(a[i])), len(bytes_b(b[j]))
            i, j = i + 1, j + 1
            while at_a != at_b:
                if at_a < at_b:
                    group[0].append(a[i])
                    at_a, i = at_a + len(bytes_a(a[i])), i + 1
                else:
                    group[1].append(b[j])
                    at_b, j = at_b + len(bytes_b(b[j])), j + 1
            groups.append(group)
        links = [(x, y) for g, h in groups for x in g for y in h]
        held.update(set(links))
        found.append((len(a), len(b), groups, links))
    most = {}
    for (x, _), n in held.items():
        most[x] = max(n, most.get(x, 0))
    for n_a, n_b, groups, links in found:
        digest = sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else ""
        yield n_a, n_b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), digest


def test_equals_a_walk_over_both_token_lists(spark, monkeypatch):
    # Small chunks, so pairs of several chunks are added up.
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 60)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    found, pairs = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id int, text string, pair string").repartition(3))
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == list(brute_force(TEXTS))
    assert pairs.groupBy("a", "b").count().where("count > 1").isEmpty()


def test_tasks_hold_few_chunks(spark, monkeypatch):
    # Each text is a chunk of its own. The texts are made up for the test.
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 30)
    docs = spark.createDataFrame([(i, f"text number {i} of a long series") for i in range(200)], "doc_id long, text string").repartition(2)
    found, _ = alignment.align_tokenizers(docs)
    rows = found.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in rows) == 200 and max(r["count"] for r in rows) < 20


def test_empty_table(spark):
    found, pairs = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"))
    assert found.collect() == [] and pairs.collect() == []


def test_sparse_product_equals_dense_product():
    rng = np.random.default_rng(3)
    one, other = rng.integers(0, 3, (7, 5)) * (rng.random((7, 5)) < 0.4), rng.integers(0, 3, (5, 9)) * (rng.random((5, 9)) < 0.4)

    def sparse(m):
        rows, columns = np.nonzero(m)
        return alignment.from_entries(rows, columns, m[rows, columns], *m.shape)

    result = alignment.product(sparse(one), alignment.transpose(alignment.transpose(sparse(other))))
    dense = np.zeros((7, 9), dtype=np.int64)
    dense[result.rows(), result.columns] = result.values
    assert (dense == one @ other).all()
