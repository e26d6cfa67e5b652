"""Word bigram model with interpolated modified Kneser-Ney smoothing.

Counting runs in two passes: words, then pairs of neighbours. Pairs travel packed, grouped by
their first word, to shards that fit in one task; a first word frequent enough to fill a
shard is split by its successors. Each shard is stored in the shared folder as an array of
pair hashes in order, with counts. Workers map these files into memory and look pairs up by
binary search, so a model may exceed the memory of a worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from examflow.llm.tables import shared_folder, stored

# White space cannot occur in a word, so these two hashes stand for no word.
END = xxh3_64_intdigest(b"\n")
BEGIN = xxh3_64_intdigest(b"\n\n")
# Tokens handled together in a task, and pairs that a shard should hold.
CHUNK_TOKENS = 400_000
SHARD_PAIRS = 1_000_000
WORD_FIELDS = np.dtype([("count", "<i8"), ("lower", "<f8"), ("left_over", "<f8")])


def token_hashes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased (A-Z) words of a text, then the end token."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter((*map(xxh3_64_intdigest, words), END), dtype=np.uint64, count=len(words) + 1)


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    x = first * np.uint64(0x9E3779B97F4A7C15) ^ (second + (first >> np.uint64(29)))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shard_of(first: np.ndarray, second: np.ndarray, hot: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each pair: by its first word, for hot first words by both."""
    spread = np.where(np.isin(first, hot), pair_hash(first, second), first)
    return ((spread >> np.uint64(8)) % np.uint64(shards)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Ids, tokens and token counts of documents, in chunks of about ``CHUNK_TOKENS``."""
    ids, tokens, size = [], [], 0
    for batch in batches:
        for i in range(batch.num_rows):
            ids.append(batch.column(0)[i])
            tokens.append(token_hashes(batch.column(1)[i].as_py()))
            size += len(tokens[-1])
            if size >= CHUNK_TOKENS:
                yield ids, np.concatenate(tokens), np.array([len(t) for t in tokens])
                ids, tokens, size = [], [], 0
    if ids:
        yield ids, np.concatenate(tokens), np.array([len(t) for t in tokens])


def _before(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each token; the begin token at the start of a document."""
    before = np.roll(tokens, 1)
    before[np.cumsum(sizes) - sizes] = BEGIN
    return before


@dataclass(frozen=True)
class Shards:
    """Sorted hash arrays in files of a shared folder, each with a value per hash."""

    folder: str
    name: str
    value: np.dtype
    shards: int
    opened: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def path(self, shard: int) -> str:
        return f"{self.folder}/{self.name}-{shard}"

    def write(self, shard: int, hashes: np.ndarray, values: np.ndarray) -> None:
        """Write under a name of its own, then rename, so a repeated task leaves one whole file."""
        files, path = fs.FileSystem.from_uri(self.path(shard))
        files.create_dir(path.rpartition("/")[0])
        part = f"{path}.{uuid4().hex}"
        with files.open_output_stream(part) as out:
            out.write(np.array([len(hashes)], dtype="<u8").tobytes() + hashes.astype("<u8").tobytes())
            out.write(values.astype(self.value).tobytes())
        files.move(part, path)

    def check(self, written: int) -> None:
        """Raise an error unless all shards that tasks wrote are in the folder as seen from here."""
        files, path = fs.FileSystem.from_uri(self.folder)
        whole = re.compile(f"{self.name}-[0-9]+")
        found = sum(bool(whole.fullmatch(f.base_name)) for f in files.get_file_info(fs.FileSelector(path, allow_not_found=True)))
        if found != written:
            raise FileNotFoundError(f"{found} of {written} files of the model are in {self.folder}; all executors must share that folder")

    def read(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Map a shard into memory; folders that are no local path are read over the network."""
        if shard not in self.opened:
            files, path = fs.FileSystem.from_uri(self.path(shard))
            if files.get_file_info(path).type == fs.FileType.NotFound:
                self.opened[shard] = np.empty(0, "<u8"), np.empty(0, self.value)
            else:
                if isinstance(files, fs.LocalFileSystem):
                    data = np.memmap(path, mode="r")
                else:
                    with files.open_input_file(path) as file:
                        data = np.frombuffer(file.read(), dtype=np.uint8)
                end = 8 + 8 * int(data[:8].view("<u8")[0])
                self.opened[shard] = data[8:end].view("<u8"), data[end:].view(self.value)
        return self.opened[shard]

    def find(self, hashes: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """The value of each hash; zeros where there is none."""
        found = np.zeros(len(hashes), dtype=self.value)
        order = np.lexsort((hashes, shard))
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for s in range(self.shards):
            asked = order[cuts[s] : cuts[s + 1]]
            if len(asked):
                keys, values = self.read(s)
                if len(keys):
                    at = np.minimum(np.searchsorted(keys, hashes[asked]), len(keys) - 1)
                    hit = keys[at] == hashes[asked]
                    found[asked[hit]] = values[at[hit]]
        return found


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: its arrays and its totals."""

    words: Shards
    pairs: Shards
    hot: np.ndarray
    tokens: int
    vocabulary: int
    discounts: tuple[float, float, float]
    unseen: float

    def word_values(self, words: np.ndarray) -> np.ndarray:
        return self.words.find(words, (words >> np.uint64(8)).astype(np.int64) % self.words.shards)

    def scores(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count in the training tokens and log10 probability of each token."""
        before = _before(tokens, sizes)
        distinct, back = np.unique(np.concatenate([tokens, before]), return_inverse=True)
        values = self.word_values(distinct)[back]
        word, context = values[: len(tokens)], values[len(tokens) :]
        count = self.pairs.find(pair_hash(before, tokens), shard_of(before, tokens, self.hot, self.pairs.shards)).astype(np.float64)
        lower = np.where(word["lower"] > 0, word["lower"], self.unseen)
        seen = np.maximum(context["count"], 1)
        direct = np.maximum(count - np.array([0.0, *self.discounts])[np.minimum(count, 3).astype(int)], 0) / seen
        rest = np.where(context["count"] > 0, context["left_over"] / seen, 1.0)
        return word["count"] * (tokens != BEGIN), np.log10(direct + rest * lower)


def discounts(n1: float, n2: float, n3: float, n4: float) -> tuple[float, float, float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more; usual values where counts of counts are missing."""
    if not (n1 and n2 and n3 and n4):
        return 0.5, 0.75, 0.9
    y = n1 / (n1 + 2 * n2)
    found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.05), i + 0.95) for i, d in enumerate(found))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens, sizes in _chunks(batches):
        words, counts = np.unique(np.append(tokens, np.uint64(BEGIN)), return_counts=True)
        counts[words == BEGIN] = len(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])


def _by_count(n: str) -> list:
    return [F.count_if(F.col(n) == i) for i in range(1, 5)]


def train(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> LanguageModel:
    """Count all words and pairs of ``docs`` and store the model in the shared folder."""
    spark, folder = docs.sparkSession, shared_folder(docs.sparkSession)
    rows = docs.select(doc_id, text)
    begin = int(np.uint64(BEGIN).astype(np.int64))
    counts = stored(rows.mapInArrow(_sums, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, vocabulary = counts.where(F.col("word") != begin).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shards = max(1, -(-total // SHARD_PAIRS))
    # At most two words per shard are this frequent.
    hot = counts.where(F.col("n") * 2 > total / shards).select("word").toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    pairs = Shards(folder, "pairs", np.dtype("<u4"), shards)
    names = ["firsts", "lengths", "seconds", "counts"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, sizes in _chunks(batches):
            before = _before(tokens, sizes)
            _, at, n = np.unique(pair_hash(before, tokens), return_index=True, return_counts=True)
            first, second = before[at], tokens[at]
            shard = shard_of(first, second, hot, shards)
            order = np.lexsort((first, shard))
            first, second, n, shard = first[order], second[order], n[order], shard[order]
            cuts = np.searchsorted(shard, np.arange(shards + 1))
            packed = []
            for s in np.flatnonzero(np.diff(cuts)):
                part = slice(cuts[s], cuts[s + 1])
                firsts, lengths = np.unique(first[part], return_counts=True)
                packed.append((s, firsts.tobytes(), lengths.astype("<u4").tobytes(), second[part].tobytes(), n[part].astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*packed, strict=True), [pa.int64(), *[pa.binary()] * 4], strict=True)], names=["shard", *names]
            )

    def merge(table: pa.Table) -> pa.Table:
        def column(name: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind)

        first, second, n = np.repeat(column("firsts", "<u8"), column("lengths", "<u4")), column("seconds", "<u8"), column("counts", "<u4")
        keys, at, back = np.unique(pair_hash(first, second), return_index=True, return_inverse=True)
        n = np.bincount(back, weights=n)
        pairs.write(table["shard"][0].as_py(), keys, np.minimum(n, np.iinfo(pairs.value).max))
        contexts, context = np.unique(first[at], return_inverse=True)
        words, ends = np.unique(second[at], return_counts=True)
        level = [np.bincount(context, weights=n == 1), np.bincount(context, weights=n == 2), np.bincount(context, weights=n > 2)]
        none = np.zeros(len(words))
        columns = [np.concatenate(pair).astype(np.int64) for pair in zip(level, [none] * 3, strict=True)]
        ends = np.concatenate([np.zeros(len(contexts)), ends]).astype(np.int64)
        # Counts of counts are kept on the first row.
        of_counts = [np.zeros(len(ends), dtype=np.int64) for _ in range(4)]
        for i in range(4):
            of_counts[i][0] = np.count_nonzero(n == i + 1)
        written = np.zeros(len(ends), dtype=np.int64)
        written[0] = 1
        return pa.table(
            [pa.array(np.concatenate([contexts, words]).view(np.int64)), *map(pa.array, (*columns, ends, *of_counts, written))],
            names=["word", "once", "twice", "more", "ends", "n1", "n2", "n3", "n4", "written"],
        )

    schema = "word long, once long, twice long, more long, ends long, n1 long, n2 long, n3 long, n4 long, written long"
    packed = rows.mapInArrow(pack, "shard long, firsts binary, lengths binary, seconds binary, counts binary")
    merged = packed.groupBy("shard").applyInArrow(merge, schema)
    parts = merged.withColumn("n", F.lit(0).cast("long")).unionByName(counts, allowMissingColumns=True)
    fields = ["once", "twice", "more", "ends", "n1", "n2", "n3", "n4", "written", "n"]
    words = stored(parts.groupBy("word").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in fields]))

    of_pairs = words.agg(*[F.sum(f"n{i}") for i in range(1, 5)], F.coalesce(F.sum("ends"), F.lit(0)), F.count_if(F.col("ends") > 0), F.coalesce(F.sum("written"), F.lit(0))).first()
    pairs.check(of_pairs[6])
    high = discounts(*[of_pairs[i] or 0 for i in range(4)])
    ends_total, types = max(of_pairs[4], 1), of_pairs[5]
    of_ends = words.agg(*_by_count("ends"), F.count_if(F.col("ends") > 2)).first()
    low = discounts(*of_ends[:4])
    spare = (low[0] * of_ends[0] + low[1] * of_ends[1] + low[2] * of_ends[4]) / ends_total if types else 1.0
    unseen = spare / (vocabulary + 1)
    discount = F.when(F.col("ends") == 1, low[0]).when(F.col("ends") == 2, low[1]).otherwise(low[2])
    word_shards = Shards(folder, "words", WORD_FIELDS, max(1, -(-vocabulary // SHARD_PAIRS)))
    valued = words.select(
        "word", F.col("n").alias("count"),
        F.when(F.col("ends") > 0, (F.col("ends") - discount) / ends_total + unseen).otherwise(0.0).alias("lower"),
        (high[0] * F.col("once") + high[1] * F.col("twice") + high[2] * F.col("more")).alias("left_over"),
        F.pmod(F.shiftrightunsigned("word", 8), F.lit(word_shards.shards)).cast("long").alias("shard"),
    )

    def keep(table: pa.Table) -> pa.Table:
        hashes = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        values = np.empty(len(hashes), dtype=WORD_FIELDS)
        for name in WORD_FIELDS.names:
            values[name] = table[name].to_numpy()[order]
        word_shards.write(table["shard"][0].as_py(), hashes[order], values)
        return pa.table({"written": [len(hashes)]})

    word_shards.check(valued.groupBy("shard").applyInArrow(keep, "written long").count())
    return LanguageModel(word_shards, pairs, hot, total, vocabulary, high, unseen)


def score(docs: DataFrame, model: LanguageModel, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Score every text.

    Returns one row per input row: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 probability under word frequencies
    with one added to each) and ``score`` (log10 probability under the model). A null text
    counts as empty: its only token is the end.
    """
    smoothed = np.log10(model.tokens + model.vocabulary + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, tokens, sizes in _chunks(batches):
            counts, logs = model.scores(tokens, sizes)
            starts = np.cumsum(sizes) - sizes
            base = np.add.reduceat(np.log10(counts + 1.0) - smoothed, starts)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i.as_py() for i in ids], kind), pa.array(sizes.astype(np.int64)),
                    pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts)),
                    pa.array(np.full(len(ids), model.tokens, dtype=np.int64)), pa.array(base), pa.array(np.add.reduceat(logs, starts)),
                ],
                names=[doc_id, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    rows = docs.select(doc_id, text)
    kind = pa.string() if rows.schema[doc_id].dataType.simpleString() == "string" else pa.int64()
    schema = f"`{doc_id}` {'string' if kind == pa.string() else 'long'}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return rows.mapInArrow(run, schema)
