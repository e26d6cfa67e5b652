"""Byte-pair encoding by dynamic programming over prefixes.

Byte-pair encoding gives every prefix of a word exactly one last token. An automaton over
the vocabulary yields all tokens ending at each position; a token is the last one if the
token before it stays unmerged next to it. Following the last tokens backwards gives the
encoding without replaying merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# Stands for the end of a word in automaton keys; other characters of a key are bytes.
_WORD_END = "Ā"
_END_SUFFIX = "</w>"
# Words and pairs remembered per worker; a store is emptied when full.
_CACHED_WORDS = 400_000
_CACHED_PAIRS = 1_000_000
# Python also splits at these separators, which Unicode does not count as white space.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
_WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, mapped back to the byte.

    Printable Latin-1 bytes stand for themselves; the others take characters from 256 on, in order.
    """
    printable = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixEncoder:
    """Encodes and decodes with a word-level BPE file (lower case, byte-level, word-end suffix)."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        vocab: dict[str, int] = data["model"]["vocab"]
        self.tokens = {i: t.encode() for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens |= {i: t.encode() for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pattern = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made = dict.fromkeys(vocab.values(), -1)
        for rank, (left, right) in enumerate(data["model"]["merges"]):
            a, b, whole = vocab[left], vocab[right], vocab[left + right]
            self.merged[a, b] = rank
            self.parts[whole], self.made[whole] = (a, b), rank
        to_byte = byte_characters()
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            if i in self.parts and not self._apart(*self.parts[i], self.made[i]):
                continue  # its own characters encode differently, so it never appears
            ends = len(token) > len(_END_SUFFIX) and token.endswith(_END_SUFFIX)
            body = token.removesuffix(_END_SUFFIX) if ends else token
            key = "".join(chr(to_byte[c]) for c in body) + _WORD_END * ends
            self.automaton.add_word(key, (len(key), i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.pieces_known: dict[str, bytes] = {}

    def _apart(self, a: int, b: int, until: float = float("inf")) -> bool:
        """Whether no merge crosses the border of ``a`` and ``b`` before rank ``until``.

        Goes back in time: undoes the later of the two tokens' merges and checks, for the
        parts that then touched, whether they would have merged before that moment. Of equal
        merges the left one comes first.
        """
        while True:
            rank = self.merged.get((a, b))
            if rank is not None and rank < until:
                return False
            if self.made[a] > self.made[b]:
                until, a = self.made[a], self.parts[a][1]
            elif self.made[b] >= 0:
                until, b = self.made[b] + 1, self.parts[b][0]
            else:
                return True

    def encode_word(self, word: str) -> list[int]:
        text = word.encode("utf-8", "surrogatepass").decode("latin-1") + _WORD_END
        compatible = self.compatible
        # By prefix length: the last token and its length; -1 where no token can end.
        last, lengths = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (length, token) in self.automaton.iter(text):
            end += 1
            if last[end] >= 0:
                continue
            if end > length:
                before = last[end - length]
                if before < 0:
                    continue
                pair = before << 32 | token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) >= _CACHED_PAIRS:
                        compatible.clear()
                    fits = compatible[pair] = self._apart(before, token)
                if not fits:
                    continue
            last[end], lengths[end] = token, length
        found, at = [], len(text)
        while at:
            found.append(last[at])
            at -= lengths[at]
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of the whole text as little-endian unsigned 32-bit integers."""
        found = []
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                found.append(self.special[part].to_bytes(4, "little"))
                continue
            # No piece holds white space, so each run of other characters encodes on its own.
            runs = _WHITE_SPACE.split(part) if _SEPARATORS.search(part) else part.split()
            for run in runs:
                ids = self.known.get(run)
                if ids is None:
                    if len(self.known) >= _CACHED_WORDS:
                        self.known.clear()
                    ids = self.known[run] = self._encode_run(run)
                found.append(ids)
        return b"".join(found)

    def _encode_run(self, run: str) -> bytes:
        # Lower case character by character: a final capital sigma becomes a plain one.
        plain = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        ids = []
        for piece in self.pieces.findall(plain):
            found = self.pieces_known.get(piece)
            if found is None:
                if len(self.pieces_known) >= _CACHED_WORDS:
                    self.pieces_known.clear()
                found = self.pieces_known[piece] = np.array(self.encode_word(piece), dtype="<u4").tobytes()
            ids.append(found)
        return b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 of the tokens, special ones included, separated by spaces."""
        return b" ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(
    docs: DataFrame, tokenizer: str, keep_ids: bool = True, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Encode every text and decode it again.

    ``tokenizer`` is the path of the tokenizer file, read once where the job is submitted.
    Returns one row per input row: the id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``
    (digests of the little-endian 32-bit ids and of the decoded UTF-8 text) and, with
    ``keep_ids``, the ids themselves. A null text counts as empty and has no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        # A worker builds the encoder once and keeps it, with the words it knows, for its later tasks.
        shared = docs.sparkSession.sparkContext.broadcast({"spec": file.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.get("encoder") or shared.value.setdefault("encoder", PrefixEncoder(shared.value["spec"]))
        for batch in batches:
            counts, digests, decoded, ids = [], [], [], []
            for value in batch.column(1):
                found = encoder.encode(value.as_py() or "")
                counts.append(len(found) // 4)
                digests.append(sha256(found).hexdigest())
                decoded.append(sha256(encoder.decode(found)).hexdigest())
                if keep_ids:
                    ids.append(np.frombuffer(found, dtype="<u4").astype(np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.string()), pa.array(decoded, pa.string())]
            names = [doc_id, "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(doc_id, text).mapInArrow(run, schema + ", ids array<int>" * keep_ids)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
