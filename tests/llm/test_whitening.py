"""Whitened vectors against numpy on a whole table, and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from examflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def expected(vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = np.floor(64 * vectors.astype(np.float32).astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, turn = np.linalg.eigh(centred.T @ centred / n)
    values, turn = values[::-1][:most], turn[:, ::-1][:, :most]
    return ((n * x - total) ** 2).sum(1), centred @ turn / np.sqrt(values), values / centred.var(0).sum()


def test_equals_numpy_with_odd_rows_left_out(spark):
    vectors = np.random.default_rng(5).normal(size=(700, 6)) * [9, 7, 5, 4, 3, 2] @ np.linalg.qr(np.random.default_rng(6).normal(size=(6, 6)))[0]
    odd = [(900, None), (901, []), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    rows = [(i, v.tolist(), "other", None) for i, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    # A repeated row and a null id count as rows of their own.
    rows += [rows[0], (None, vectors[1].tolist(), None, None)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), most=4).collect()
    deviation, whitened, explained = expected(np.concatenate([vectors, vectors[:2]]), 4)
    assert len(found) == 702 * 4 and {r.n for r in found} == {702}
    signs = {c: 0.0 for c in range(1, 5)}
    for r in found:
        at = 701 if r.vec_id is None else r.vec_id
        want = whitened[at][r.component - 1]
        signs[r.component] = signs[r.component] or np.sign(r.whitened * want)
        assert r.whitened == pytest.approx(signs[r.component] * want, abs=1e-9)
        assert r.deviation == deviation[at] and r.explained == pytest.approx(explained[r.component - 1])
        assert r.identity_error < 1e-9


def test_many_blocks_fill_a_grid(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_SIZE", 30)
    vectors = np.random.default_rng(7).normal(size=(331, 3))
    found = whitening.whiten(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(7))
    values = np.array([[r.whitened for r in found.where(f"component = {c}").orderBy("vec_id").collect()] for c in (1, 2, 3)])
    assert np.cov(values, bias=True) == pytest.approx(np.eye(3), abs=1e-9)


def test_tables_without_variance_give_no_rows(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(3)], SCHEMA)
    assert whitening.whiten(same).collect() == []
    # One direction without variance: it is left out.
    line = spark.createDataFrame([(i, [float(i), 2.0], None, None) for i in range(3)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
