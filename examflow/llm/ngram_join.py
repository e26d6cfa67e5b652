"""Near-duplicate documents: Jaccard similarity join of word shingles with partition-enumeration signatures.

The domain of shingle hashes is cut into partitions. Two sets of similar size that differ
in few elements agree completely on several partitions, so they share a signature made of
a pair of partitions. Bands of set size fix the number of partitions, and a set close to
the upper end of its band also signs for the next band, so that linked sets always have a
band in common. Sets of up to 31 shingles sign every element, which finds every link. For
larger sets the chance that a link at exactly the threshold has no signature in common is
about one in a million, over the random choice of the hash and whatever the data. A pair of
partitions that holds hardly any element signs nothing, or every frequent passage would
bring unlike documents together.

Equal sets are one node of the graph. Within a bucket of equal signatures each node is
first compared with the pivot that shares most buckets with it, then with the nearest of many; only nodes
that this leaves in different components are compared with one another, behind a lossless bound on the
symmetric difference. Every
candidate is verified on the full sets. A link never leaves its component, so the links of
each set are then counted among the members of its component, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from examflow.llm.components import closest_pivots, connected_components, may_link, merged, mixed_buckets, nearest_pivots, open_pairs
from examflow.llm.tables import only_results, stored

# Odd multipliers that tell the positions of a shingle apart.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5,
                    0x85EBCA77C2B2AE63, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0xD6E8FEB86659FD93], dtype=np.uint64)
# Sets below this size sign single elements.
SMALL_SET = 32
# By band (floor of log2 of the size): partitions, and the distances of the partitions that are paired.
_ENUMERATION = {5: (24, range(1, 13)), 6: (48, range(1, 5)), 7: (96, range(1, 2))}
# From 256 elements on: disjoint pairs of this many partitions out of those of the band.
_LARGE_PARTITIONS = 192
# Elements that a partition holds at the upper end of its band.
_PER_PARTITION = 8 / 3
# Elements that a signing pair of partitions holds at least: in bands up to 7, and above.
_LEAST_ELEMENTS = (2, 3)
# Cells of the sketch that tells sets apart without reading them; rows carry half as many into their buckets.
_CELLS = 2048
# How often each node of the mixed buckets then meets the nearest of many pivots before they meet one another.
PIVOT_TURNS = 2
# Sets of a component that are compared with as many others at once when links are counted.
BLOCK = 128
# Different shingles that one step of the comparison looks at.
_COLUMNS = 8192

SHINGLED_SCHEMA = "n_shingles long, node long, sketch array<long>, shingles binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 48-bit hashes of the ``width``-word shingles; of the whole text if it has fewer words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total += hashes[place : place + count] * _PLACES[place % len(_PLACES)] + np.uint64(place // len(_PLACES))
    return np.unique(_mix(total) >> np.uint64(16))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Signatures of one set for its size band and, near the upper end, for the next band."""
    size = len(shingles)
    if size == 0:
        return shingles
    band = size.bit_length() - 1
    bands = [band, band + 1] if 4 * size >= 3 * 2 ** (band + 1) else [band]
    return np.concatenate([_band_signatures(shingles, b) for b in bands])


def _band_signatures(shingles: np.ndarray, band: int) -> np.ndarray:
    seed = np.array([band + 1], dtype=np.uint64) * _PLACES[:1]
    if 2**band < SMALL_SET:
        return _mix(shingles + seed)
    partitions = int(2 ** (band + 1) / _PER_PARTITION)
    used, distances = _ENUMERATION.get(band, (min(partitions, _LARGE_PARTITIONS), None))
    # The hashes are sorted, so a partition of equal hash ranges is a run of neighbours.
    edges = (np.arange(used + 1, dtype=np.uint64) * np.uint64(2**48 // partitions)).astype(np.uint64)
    cuts = np.searchsorted(shingles, edges)
    running = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_mix(shingles[: cuts[-1]] + seed), dtype=np.uint64)])
    content, held = running[cuts[1:]] - running[cuts[:-1]], np.diff(cuts)
    least = _LEAST_ELEMENTS[band > 7]
    if distances is None:
        pairs = [(content[0::2], content[1::2], held[0::2] + held[1::2], 0)]
    else:
        pairs = [(content, np.roll(content, -d), held + np.roll(held, -d), d) for d in distances]
    found = []
    for first, second, elements, distance in pairs:
        number = np.arange(len(first), dtype=np.uint64) + np.uint64(distance << 20)
        value = _mix(first * _PLACES[1] + second * _PLACES[2] + number * _PLACES[3] + seed)
        found.append(value[elements >= least])
    return np.concatenate(found)


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """Parity of the set in each cell; differing cells never outnumber differing elements."""
    odd = np.bincount((shingles & np.uint64(_CELLS - 1)).astype(np.int64), minlength=_CELLS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _pack(shingles: np.ndarray) -> bytes:
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, 6)
    return wide.reshape(-1).view("<u8")


def signed(docs: DataFrame, width: int = 5, text: str = "text") -> DataFrame:
    """Set fingerprint (``node``) and ``signatures`` of each document.

    Within a task only the first of equal sets has signatures, so a large group of copies leaves few of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sigs = [], []
            for value in batch.column(0):
                shingles = shingle_set(value.as_py(), width)
                node = _fingerprint(_pack(shingles))
                if node not in seen:
                    seen.add(node)
                    nodes.append(node)
                    sigs.append(signatures(shingles).view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), _lists(sigs)], names=["node", "signatures"])

    return docs.select(text).mapInArrow(run, "node long, signatures array<long>")


def shingled(docs: DataFrame, width: int = 5, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: id, set size, set fingerprint (``node``), sketch and packed set.

    Within a task only the first of equal sets has its sketch and its packed set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, nodes, sketches, sets = [], [], [], []
            for value in batch.column(1):
                shingles = shingle_set(value.as_py(), width)
                packed = _pack(shingles)
                node = _fingerprint(packed)
                known = node in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                sketches.append(_sketch(shingles) if not known else shingles[:0].view(np.int64))
                sets.append(None if known else packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), _lists(sketches), pa.array(sets, pa.binary())],
                names=[doc_id, "n_shingles", "node", "sketch", "shingles"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(run, f"`{doc_id}` {kind}, {SHINGLED_SCHEMA}")


def _fingerprint(packed: bytes) -> int:
    return int(np.uint64(xxh3_64_intdigest(packed)).astype(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, dtype=np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that the sketches do not rule out."""
    a, b = (nodes.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("sketch").alias(f"sketch_{end}")) for end in "ab")
    return pairs.join(a, "a").join(b, "b").where(may_link(percent, _CELLS)).select("a", "b")


def _verified(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets, looked up in ``nodes``, reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, first = [], None, None
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = x.as_py(), y.as_py()
                if x != last:
                    last, first = x, _unpack(x)
                second = _unpack(y)
                if len(first) == 0 or len(second) == 0:
                    keep.append(False)
                    continue
                at = np.searchsorted(first, second)
                at[at == len(first)] = 0
                common = int(np.count_nonzero(first[at] == second))
                keep.append(100 * common >= percent * (len(first) + len(second) - common))
            yield pa.RecordBatch.from_arrays(
                [c.filter(pa.array(keep, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"]
            )

    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = nodes.select("node", "shingles").join(asked, "node", "left_semi")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


@only_results
def near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Words are separated by white space and compared with A-Z in lower case. A text of fewer
    words is one shingle. Returns one row per input row: the id, ``n_shingles`` (size of the
    set), ``n_links`` (how many other distinct sets are linked with it) and
    ``component_id``, the smallest id reachable over links. A null or blank text has an
    empty set and is linked with nothing. Rows that repeat an id each get a row; rows with a
    null id take part and never name a component unless all its ids are null.
    """
    members = _members(docs, width, text)
    table, nodes = _sets(docs, members, width, text, doc_id)
    roots = _roots(members, nodes, percent)
    named = table.where("n_shingles > 0").groupBy("node").agg(F.min(doc_id).alias("least_id"))
    grouped = named.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    degree = _link_counts(nodes, roots, percent)
    named = grouped.join(least, "root").join(degree, "node", "left").select("node", "component_id", "n_links")
    return (
        table
        .join(named, "node", "left")
        .select(
            doc_id, "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(doc_id)).alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


@only_results
def _members(docs: DataFrame, width: int, text: str) -> DataFrame:
    """``bucket``, ``node`` and ``root`` of the nodes that share a signature with others; each is its own root."""
    return mixed_buckets(signed(docs, width, text).select("node", F.explode("signatures").alias("bucket")).withColumn("root", F.col("node")))


@only_results
def _sets(docs: DataFrame, members: DataFrame, width: int, text: str, doc_id: str) -> tuple[DataFrame, DataFrame]:
    """Id, set size and ``node`` of every document; size, sketch and packed set of each node among ``members``."""
    table = stored(shingled(docs, width, text, doc_id))
    sets = table.where("shingles IS NOT NULL").select("node", F.col("n_shingles").alias("n"), "sketch", "shingles")
    nodes = sets.join(members.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"])
    return table.select(doc_id, "n_shingles", "node"), nodes


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for first in range(0, int(column[-1]) + 1, _COLUMNS):
        low, high = np.searchsorted(column, (first, first + _COLUMNS))
        holds = np.zeros((len(sets), _COLUMNS), dtype=np.float32)
        holds[owner[low:high], column[low:high] - first] = 1
        common += holds @ holds.T
    return common


def _link_counts(nodes: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """``n_links`` of each ``node`` of ``roots``: the sets of its component that reach the threshold with it.

    Each two blocks of a component meet in one group, so a large component is spread over many
    groups and a set moves once for each block, not for each pair.
    """

    def count(group: pa.Table) -> pa.Table:
        sets = [_unpack(packed.as_py()) for packed in group["shingles"]]
        sizes, block = np.array([len(s) for s in sets]), group["block"].to_numpy()
        common = _common(sets)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, False)
        if block.min() != block.max():  # pairs within one block are counted where it meets itself
            linked &= block[:, None] != block[None, :]
        return pa.table({"node": group["node"], "n_links": pa.array(linked.sum(axis=1), pa.int64())})

    blocks = roots.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    placed = roots.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    meeting = placed.join(nodes.select("node", "shingles"), "node").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    groups = meeting.select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "block", "shingles"
    ).groupBy("root", "low", "high")
    return groups.applyInArrow(count, "node long, n_links long").groupBy("node").agg(F.sum("n_links").alias("n_links"))


@only_results
def _roots(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of every component of linked nodes.

    A bucket is mixed while its nodes belong to several components. Its nodes meet pivots, one
    for each node and turn, which joins a large group of near copies in a number of pairs linear
    in its size. What is still mixed after the last turn is compared in full.
    """
    def verified(pairs: DataFrame) -> DataFrame:
        return _verified(stored(_likely(pairs, nodes, percent)), nodes, percent)

    half = _CELLS // 128
    # The two halves of a sketch laid over one another are the sketch of half as many cells.
    folded = F.zip_with(F.slice("sketch", 1, half), F.slice("sketch", half + 1, half), lambda x, y: x.bitwiseXOR(y))
    sets = nodes.select("node", "n", folded.alias("sketch"))
    links = stored(verified(closest_pivots(members, 0)))
    members = merged(members, links)
    for turn in range(PIVOT_TURNS):
        links = stored(links.unionByName(verified(nearest_pivots(members, sets, turn, percent))))
        members = merged(members, links)
    return connected_components(links.unionByName(verified(open_pairs(members, sets, percent, _CELLS // 2))))
