"""Approximate nearest neighbours by counting collisions on single projections.

Rows are dealt into blocks. A block projects its vectors on random lines and sorts each
projection. A query opens a window around its own projection on every line and widens all
windows together step by step (virtual rehashing); a row inside enough windows becomes a
candidate. Once a block has enough candidates they are verified with the exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# First half-width of a window, in standard deviations of the projections.
FIRST_WIDTH = 0.6
FOUND_SCHEMA = "query_id long, vec_id long, score double"


def block_search(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int,
    lines: int, share: float, candidates: float, growth: float, seed: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and cosines of its nearest rows of one block.

    A row is a candidate when it lies in at least ``share`` of the windows; windows grow by the
    factor ``growth`` until ``candidates`` of the block's rows (and some more than ``k``) are.
    """
    length, query_length = np.linalg.norm(rows, axis=1), np.linalg.norm(queries, axis=1)
    directions = np.random.default_rng(seed).standard_normal((rows.shape[1], lines))
    places = (rows / length[:, None]) @ directions
    order = np.argsort(places, axis=0, kind="stable")
    ordered = np.take_along_axis(places, order, axis=0).T.copy()
    order = order.T.copy()
    centres = (queries / query_length[:, None]) @ directions
    enough = min(len(rows), int(candidates * len(rows)) + 40 * k)
    least = int(np.ceil(share * lines))
    spread = float(np.std(places)) + 1e-12
    # Window borders of all queries at one width, found on first use: per line and query, start and stop.
    borders: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def windows(step: int) -> tuple[np.ndarray, np.ndarray]:
        if step not in borders:
            width = FIRST_WIDTH * spread * growth**step
            borders[step] = tuple(
                np.array([np.searchsorted(ordered[i], centres[:, i] + way * width, side) for i in range(lines)])
                for way, side in ((-1, "left"), (1, "right"))
            )
        return borders[step]

    for q, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        start, stop = (border[:, q] for border in windows(0))
        hits = np.bincount(np.concatenate([order[i, start[i] : stop[i]] for i in range(lines)]), minlength=len(rows))
        step = 0
        while True:
            near = np.flatnonzero(hits >= least)
            if len(near) >= enough or (stop - start).min() == len(rows):
                break
            step += 1
            wider_start, wider_stop = (border[:, q] for border in windows(step))
            fresh = [order[i, wider_start[i] : start[i]] for i in range(lines)]
            fresh += [order[i, stop[i] : wider_stop[i]] for i in range(lines)]
            hits += np.bincount(np.concatenate(fresh), minlength=len(rows))
            start, stop = wider_start, wider_stop
        near = near[ids[near] != query_id]
        cosine = (rows[near] * query).sum(axis=1) / (length[near] * query_length[q])
        best = np.lexsort((ids[near], -cosine))[:k]
        yield query_id, ids[near][best], cosine[best]


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Rows with an id and a vector of finite components that are not all zero."""
    return vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).cast("array<double>").alias("vector")).where(
        "vec_id IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    )


def _numbers(n: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_rows: int = 20_000,
    query_rows: int = 2_000,
    lines: int = 80,
    share: float = 0.75,
    candidates: float = 0.05,
    growth: float = 1.2,
    seed: int = 7,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine found for every row of ``queries``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the exact cosine in double
    precision; ties go to the smaller id. A row is never a neighbour of a query with its own
    id. Vectors that are null, zero or hold null or non-finite components take no part, nor
    do vectors of another length than the query. Queries that repeat id and vector count
    once; other repeated rows are separate candidates.
    """
    rows, asked = usable(vectors, vec_id, embedding), usable(queries, vec_id, embedding).distinct()
    row_blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-asked.count() // query_rows))
    size = F.size("vector").alias("size")
    rows = rows.select("vec_id", "vector", size, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(row_blocks)).alias("block"),
                       F.explode(_numbers(query_blocks)).alias("part"))
    asked = asked.select("vec_id", "vector", size, F.explode(_numbers(row_blocks)).alias("block"),
                         F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("part"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        left = left.sort_values("vec_id", kind="stable")
        found = [
            pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores})
            for query_id, ids, scores in block_search(
                left["vec_id"].to_numpy(), np.stack(left["vector"].to_numpy()), right["vec_id"].to_numpy(),
                np.stack(right["vector"].to_numpy()), k, lines, share, candidates, growth, seed,
            )
        ]
        return pd.concat(found)

    keys = ["size", "block", "part"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, FOUND_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
