"""Whitening of vectors: centred, rotated to principal components, scaled to unit variance.

Centred rows are packed into the blocks of an MLlib ``BlockMatrix``. Transpose-multiply gives
the scatter matrix, which is small and decomposed locally; a second block product projects
every row. A product's result blocks decide how MLlib spreads its work, so blocks are laid
out on a square grid, never in one long column whose product would end in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.llm.tables import stored

# Numbers in a block: 512 KB of doubles.
BLOCK_SIZE = 1 << 16


def whole_numbers(vector: str, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Each entry as ``floor(scale * entry) + offset``, so sums over any number of rows are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset))


def usable(vector: str) -> Column:
    """The vector has entries, and all of them are finite numbers."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def _pack(rows: DataFrame, centre: list[int], n: int, height: int) -> DataFrame:
    """Rows as blocks of ``height`` centred vectors: their ids, deviations and numbers, padded with zero rows.

    ``n * x - sum`` is a whole number, so centring loses nothing before the division by ``n``.
    """
    width, id_type = len(centre), rows.schema["_id"].dataType
    offset = F.zip_with("_x", F.array(*map(F.lit, centre)), lambda x, s: x * n - s)
    squares = F.aggregate("_off", F.lit(0).cast("long"), lambda t, v: F.try_add(t, F.try_multiply(v, v)))
    ready = rows.withColumn("_off", offset).select("_id", squares.alias("_deviation"), "_off")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), height):
                part = batch.slice(at, height)
                block = np.zeros((height, width))
                block[: len(part)] = part.column(2).flatten().to_numpy().reshape(len(part), width) / n
                columns = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), c) for c in part.columns[:2]]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([block.tobytes()])], names=["ids", "deviations", "block"])

    schema = T.StructType().add("ids", T.ArrayType(id_type)).add("deviations", T.ArrayType(T.LongType())).add("block", T.BinaryType())
    return ready.mapInArrow(run, schema)


def _matrix(blocks: RDD, place: Callable[[int], tuple[int, int]], height: int, width: int) -> BlockMatrix:
    """Numbered blocks as a block matrix, each at the place that its number gives."""
    return BlockMatrix(blocks.map(lambda b: (place(b[0]), DenseMatrix(height, width, b[1].ravel(order="F")))), height, width)


def covariance(blocks: RDD, n: int, side: int, height: int, width: int) -> np.ndarray:
    """Covariance (divisor ``n``) of centred rows given as numbered blocks.

    Block ``i`` stands in column ``i % side`` of the left factor and ``i // side % side`` of the
    right one, so the product is a grid of partial scatter matrices, which are then added up.
    """
    left = _matrix(blocks, lambda i: (i, i % side), height, width)
    right = _matrix(blocks, lambda i: (i, i // side % side), height, width)
    parts = left.transpose().multiply(right).blocks
    return parts.map(lambda b: b[1].toArray()).treeReduce(np.add) / n


def components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues with their unit eigenvectors (as columns), largest first.

    Directions without variance, rounding aside, cannot be scaled to unit variance and are left out.
    """
    values, vectors = np.linalg.eigh((matrix + matrix.T) / 2)
    values, vectors = values[::-1][:most], vectors[:, ::-1][:, :most]
    kept = values > max(0.0, np.trace(matrix)) * len(matrix) * np.finfo(float).eps
    return values[kept], vectors[:, kept]


def whiten(
    rows: DataFrame, vector: str = "embedding", row_id: str = "vec_id", most: int = 32, scale: int = 64, offset: int = 1_000_000
) -> DataFrame:
    """Project every vector on the principal components of all, each scaled to unit variance.

    Entries are first rounded to multiples of 1 / ``scale`` (see ``whole_numbers``). Returns one row
    per vector and component, at most ``most`` of them: the id, ``component`` (from 1, by falling
    variance), ``n`` (vectors), ``deviation`` (exact sum of squares of ``n * x - sum``, null
    where it exceeds a long), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (greatest difference between the result's covariance and the identity).

    Vectors that are null or empty, or hold null or non-finite entries, take no part, and neither
    do those of another length than the longest. Repeated rows and null ids count as rows of
    their own. An empty table, or one without any variance, gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    found = stored(rows.where(usable(vector)).select(F.col(row_id).alias("_id"), whole_numbers(vector, scale, offset).alias("_x")))
    id_type = found.schema["_id"].dataType
    schema = T.StructType().add(row_id, id_type).add("component", T.IntegerType()).add("n", T.LongType()).add("deviation", T.LongType())
    for name in ("whitened", "explained", "identity_error"):
        schema = schema.add(name, T.DoubleType())
    width = found.agg(F.max(F.size("_x"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schema)
    found = found.where(F.size("_x") == width)
    n, *sums = found.agg(F.count("*"), *[F.sum(F.col("_x")[i]) for i in range(width)]).first()

    height = max(1, BLOCK_SIZE // width)
    packed = stored(_pack(found, sums, n, height))
    numbered = packed.rdd.zipWithIndex()
    centred = numbered.map(lambda r: (r[1], np.frombuffer(r[0].block).reshape(height, width)))
    count = packed.count()
    side = math.isqrt(count - 1) + 1
    grid = min(side, math.isqrt(packed.rdd.getNumPartitions()) + 1)
    matrix = covariance(centred, n, grid, height, width)
    values, vectors = components(matrix, most)
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)

    # The whitening matrix repeats along the diagonal, so every block of rows meets it at its own place.
    turn = DenseMatrix(width, k, (vectors / np.sqrt(values)).ravel(order="F"))
    diagonal = BlockMatrix(spark.sparkContext.range(side).map(lambda i: ((i, i), turn)), width, k)
    folded = _matrix(centred, lambda i: (i // side, i % side), height, width)
    projected = folded.multiply(diagonal).blocks.map(lambda b: (b[0][0] * side + b[0][1], b[1].toArray().tobytes()))
    result = stored(spark.createDataFrame(projected, "number long, whitened binary"))
    whitened = result.rdd.map(lambda r: (r.number, np.frombuffer(r.whitened).reshape(height, k)))
    error = float(np.abs(covariance(whitened, n, grid, height, k) - np.eye(k)).max())
    explained = (values / np.trace(matrix)).tolist()

    labels = T.StructType([T.StructField("number", T.LongType()), *packed.schema.fields[:2]])
    ids = spark.createDataFrame(numbered.map(lambda r: (r[1], r[0].ids, r[0].deviations)), labels)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, deviations = batch.column(0)[i].values, batch.column(1)[i].values
                size = len(own)
                take = pa.array(np.repeat(np.arange(size), k))
                numbers = np.frombuffer(batch.column(2)[i].as_py())[: size * k]
                columns = [own.take(take), np.tile(np.arange(1, k + 1, dtype=np.int32), size), np.full(size * k, n), deviations.take(take),
                           numbers, np.tile(explained, size), np.full(size * k, error)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=schema.names)

    return ids.join(result, "number").select("ids", "deviations", "whitened").mapInArrow(unpack, schema)
