"""Alignment of two tokenizers: which tokens of one cover the same text as tokens of the other.

A token's bytes are a row of a sparse incidence matrix (tokens by bytes of the text). The
row-wise product of one matrix with the transpose of the other links tokens that overlap.
Where a link shares no token with the link before it, both tokenizers ended a token, and a new
group begins. The product of two group-incidence matrices then links all tokens of a group.

Texts are aligned in chunks. How many documents hold an id pair is summed over the distinct
pairs of chunks, so common pairs travel once a chunk and not once a document.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from examflow.llm.bpe import byte_characters
from examflow.llm.tables import stored

# Characters of text aligned at once; a longer text is a chunk of its own.
CHUNK_CHARS = 1 << 20
# Chunks that a task of the last step holds on average. Python gets them with all their links at once.
CHUNKS_PER_TASK = 4


@dataclass(frozen=True)
class Csr:
    """A sparse matrix by rows: row ``i`` holds ``values`` at ``columns`` from ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def rows(self) -> np.ndarray:
        """Row number of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def from_entries(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Csr:
    """Matrix of the given entries; those at the same place are added up."""
    key = rows.astype(np.int64) * width + columns
    if np.any(key[1:] < key[:-1]):
        order = np.argsort(key, kind="stable")
        key, values = key[order], values[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    key, values = key[first], np.add.reduceat(values, first) if len(first) else values
    return Csr(np.searchsorted(key, np.arange(height + 1) * width), key % width, values, width)


def transpose(a: Csr) -> Csr:
    return from_entries(a.columns, a.rows(), a.values, a.width, len(a.starts) - 1)


def product(a: Csr, b: Csr) -> Csr:
    """``a @ b`` row by row: each entry of a row of ``a`` brings in one row of ``b``, scaled."""
    counts = np.diff(b.starts)[a.columns]
    before = np.cumsum(counts) - counts
    entry = np.arange(counts.sum()) + np.repeat(b.starts[a.columns] - before, counts)
    values = np.repeat(a.values, counts) * b.values[entry]
    return from_entries(np.repeat(a.rows(), counts), b.columns[entry], values, len(a.starts) - 1, b.width)


def byte_incidence(lengths: np.ndarray, width: int) -> Csr:
    """Tokens by bytes: each token holds the bytes after those of the token before it."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Csr(starts, np.arange(width), np.ones(width, dtype=np.int64), width)


def shared_groups(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of two tokenizations of the same bytes; a group ends where tokens of both end."""
    width = int(lengths_a.sum())
    overlap = product(byte_incidence(lengths_a, width), transpose(byte_incidence(lengths_b, width)))
    one, other = overlap.rows(), overlap.columns
    group = np.cumsum((np.diff(one, prepend=0) > 0) & (np.diff(other, prepend=0) > 0))
    found_a, found_b = np.zeros(len(lengths_a), dtype=np.int64), np.zeros(len(lengths_b), dtype=np.int64)
    found_a[one], found_b[other] = group, group
    return found_a, found_b


# Pieces that byte-level BPE files of this kind split a text into before merging.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


class Tokenizers:
    """A byte-level BPE file (A) and a sentence-piece model (B), with the bytes and the decimal ids of their tokens."""

    def __init__(self, byte_spec: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        model, to_byte = json.loads(byte_spec)["model"], byte_characters()
        vocab = {t: i for t, i in model["vocab"].items() if all(c in to_byte for c in t)}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merged = [vocab["".join(pair)] for pair in pairs]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level file do not follow the order of its merges")
        special = {t["content"] for t in json.loads(byte_spec)["added_tokens"]}
        ranks = {bytes(to_byte[c] for c in t): i for t, i in vocab.items() if t not in special}
        self.one = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.other = SentencePieceProcessor(model_proto=piece_model)
        known = {i: t for t, i in ranks.items()}
        pieces = [self.other.id_to_piece(i) for i in range(self.other.get_piece_size())]
        self.bytes_a = [known.get(i, b"") for i in range(max(known) + 1)]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.other.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths_a, self.lengths_b = np.array([len(t) for t in self.bytes_a]), np.array([len(t) for t in self.bytes_b])
        # Ids as text followed by a separator: within a group, after the last of A and after the last of B.
        ids = [b"%d" % i for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.inside, self.end_a, self.end_b = (np.array([i + mark for i in ids], dtype=object) for mark in (b",", b"|", b";"))

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both for every text; none where the tokens' bytes are not those of a space and the text."""
        ids_a, ids_b = [], []
        for text, b in zip(texts, self.other.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            a, whole = self.one.encode_ordinary(spaced) if text else [], spaced.encode()
            same = b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            ids_a.append(a if same else [])
            ids_b.append(b if same else [])
        return ids_a, ids_b


def _sums(values: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Sum of whole numbers per owner; ``owner`` is sorted."""
    total = np.concatenate([[0], np.cumsum(values)])
    return np.diff(total[np.searchsorted(owner, np.arange(count + 1))])


def align(texts: list[str], tokenizers: Tokenizers) -> dict[str, object]:
    """Align a chunk of texts.

    Per text: token counts, groups, links and the groups as text (hashed). Per distinct linked id
    pair of the chunk: both ids and how many texts hold it. ``text``, ``pair`` and ``times`` say
    how often each text links each pair.
    """
    ids_a, ids_b = tokenizers.encode(texts)
    n_a, n_b = (np.array([len(i) for i in ids], dtype=np.int64) for ids in (ids_a, ids_b))
    a, b = (np.fromiter((i for own in ids for i in own), np.int64, int(n.sum())) for ids, n in ((ids_a, n_a), (ids_b, n_b)))
    count, text_a, text_b = len(texts), np.repeat(np.arange(len(texts)), n_a), np.repeat(np.arange(len(texts)), n_b)
    group_a, group_b = shared_groups(tokenizers.lengths_a[a], tokenizers.lengths_b[b])
    groups = int(group_a[-1]) + 1 if len(a) else 0
    text_of_group = np.zeros(groups, dtype=np.int64)
    text_of_group[group_a] = text_a

    # Groups by ids, with how often each group holds an id; a group lies in one text.
    most_a, most_b = len(tokenizers.bytes_a), len(tokenizers.bytes_b)
    held_a = from_entries(group_a, a, np.ones(len(a), dtype=np.int64), groups, most_a)
    held_b = from_entries(group_b, b, np.ones(len(b), dtype=np.int64), groups, most_b)
    # One row for each id of each group of A, so the product keeps texts apart.
    rows = Csr(np.arange(len(held_a.columns) + 1), held_a.rows(), held_a.values, groups)
    linked = product(rows, held_b)
    row = linked.rows()
    links = from_entries(text_of_group[held_a.rows()[row]], held_a.columns[row] * most_b + linked.columns, linked.values, count, most_a * most_b)
    pairs, pair = np.unique(links.columns, return_inverse=True)

    order = np.argsort(np.concatenate([group_a, group_b]), kind="stable")
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    marked = np.concatenate([np.where(last_a, tokenizers.end_a[a], tokenizers.inside[a]), np.where(last_b, tokenizers.end_b[b], tokenizers.inside[b])])[order]
    ends = np.cumsum(n_a + n_b)
    digests = [sha256(b"".join(marked[end - n : end])[:-1]).hexdigest() if n else "" for end, n in zip(ends.tolist(), (n_a + n_b).tolist(), strict=True)]
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(text_of_group, minlength=count), "n_links": _sums(links.values, links.rows(), count),
        "groups": digests, "a": pairs // most_b, "b": pairs % most_b, "texts": np.bincount(pair, minlength=len(pairs)),
        "text": links.rows(), "pair": pair, "times": links.values,
    }


PER_TEXT = ("n_a", "n_b", "n_groups", "n_links")
PER_CHUNK = ("a", "b", "texts", "text", "pair", "times")


def _aligned_chunks(docs: DataFrame, byte_spec: str, piece_model: bytes) -> DataFrame:
    """One row per chunk of texts, with the columns of ``align`` as arrays and a number of its own."""
    shared = docs.sparkSession.sparkContext.broadcast((byte_spec, piece_model))
    longs = T.ArrayType(T.LongType())
    schema = T.StructType().add("chunk", T.LongType()).add("ids", T.ArrayType(docs.schema["_id"].dataType)).add("groups", T.ArrayType(T.StringType()))
    for name in (*PER_TEXT, *PER_CHUNK):
        schema = schema.add(name, longs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, number = Tokenizers(*shared.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(t or "") for t in batch.column(1).to_pylist()]) // CHUNK_CHARS
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(start, end - start)
                found = align([t or "" for t in part.column(1).to_pylist()], tokenizers)
                columns = [part.column(0), pa.array(found["groups"], pa.string()), *(pa.array(found[c], pa.int64()) for c in (*PER_TEXT, *PER_CHUNK))]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *lists], names=schema.names)
                number += 1

    return docs.mapInArrow(run, schema)


def align_tokenizers(
    docs: DataFrame, byte_file: str | None = None, piece_file: str | None = None, text: str = "text", doc_id: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of a byte-level BPE file (A) and a sentence-piece model (B) on every text.

    A encodes a space and the text, B the text, before which it puts a space itself. The strings of
    special tokens are plain text. Byte offsets where tokens of both end cut a text into groups, and
    every A token of a group is linked with every B token of it.

    Returns two tables. Documents, one row per input row: the id, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is in as many documents as any pair of its A id),
    ``count_sum`` (sum over links of the documents that hold the pair) and ``groups_sha256``
    (digest of ``a1,a2|b1;a3|b2,b3``). Pairs: ``a``, ``b``, ``documents`` and ``best``.

    Texts that are null or empty, or that either tokenizer does not reproduce byte by byte, have
    zeros and an empty digest. Repeated rows count as documents of their own; an empty table
    gives two empty ones; other columns are ignored. File paths default to those in ``TOKENIZER_DIR``.
    """
    folder = os.environ.get("TOKENIZER_DIR", ".")
    with open(byte_file or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as one, open(piece_file or os.path.join(folder, "piece_bpe_32k.model"), "rb") as other:
        files = one.read(), other.read()
    chunks = stored(_aligned_chunks(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")), *files))

    held = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b", "texts")).alias("at", "p")).select("chunk", "at", "p.*")
    counts = held.groupBy("a", "b").agg(F.sum("texts").alias("documents"))
    counts = stored(counts)
    # One row per token of A, so its size is bounded by the vocabulary.
    greatest = counts.groupBy("a").agg(F.max("documents").alias("_most"))
    pairs = counts.join(F.broadcast(greatest), "a").select("a", "b", "documents", (F.col("documents") == F.col("_most")).alias("best"))

    tasks = chunks.count() // CHUNKS_PER_TASK + 1
    looked_up = held.select("chunk", "at", "a", "b").join(pairs, ["a", "b"]).select("chunk", "at", "documents", "best").repartition(tasks, "chunk").groupBy("chunk").agg(
        F.array_sort(F.collect_list(F.struct("at", "documents", "best"))).alias("_known")
    )
    whole = chunks.select("chunk", "ids", "groups", *PER_TEXT, "text", "pair", "times").repartition(tasks, "chunk").join(looked_up, "chunk", "left")
    schema = T.StructType().add(doc_id, docs.schema[doc_id].dataType)
    for name in (*PER_TEXT, "n_best", "count_sum"):
        schema = schema.add(name, T.LongType())
    schema = schema.add("groups_sha256", T.StringType())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own = {name: batch.column(name)[i].values for name in batch.schema.names if name != "chunk"}
                if own["_known"] is None:  # no text of the chunk has tokens
                    best = total = np.zeros(len(own["ids"]), dtype=np.int64)
                else:
                    owner, pair, times = (own[c].to_numpy() for c in ("text", "pair", "times"))
                    documents, is_best = own["_known"].field("documents").to_numpy(), own["_known"].field("best").to_numpy(zero_copy_only=False)
                    best, total = (_sums(times * v[pair], owner, len(own["ids"])) for v in (is_best, documents))
                columns = [own["ids"], *(own[c] for c in PER_TEXT), pa.array(best), pa.array(total), own["groups"]]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    columns = ["ids", "groups", *PER_TEXT, "text", "pair", "times", "_known"]
    return whole.select(*columns).mapInArrow(finish, schema), pairs
