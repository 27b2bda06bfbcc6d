"""Byte-level BPE: texts to token ids and back.

A text is cut into pre-tokens. Those that are tokens themselves are found with a minimal perfect
hash over the vocabulary. The others are merged from their bytes, which form a linked
list, the best pair next from a heap, so a pre-token of n bytes takes n log n steps.

The vocabulary is a file of ranks: per line a token in base 64 and its rank, which is
its id. A null text is encoded like an empty one, as no ids.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from barlake.llm.columns import per_text

#: How texts are cut for the rank files.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

#: Words whose ids a worker remembers.
MEMORY = 300_000

IDS = pa.list_(pa.int32())


class PerfectHash:
    """Gives each of n fixed byte strings its own slot from 0 to n - 1.

    Strings fall into buckets; each bucket stores a seed under which all of its strings
    land in free slots, the largest buckets choosing first. Buckets of a single string
    come last and store their slot.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.buckets = len(keys), len(keys) // 3 + 1
        self.seeds = [0] * self.buckets
        members: dict[int, list[int]] = {}
        for key in keys:
            hashed = xxhash.xxh3_64_intdigest(key)
            members.setdefault(hashed % self.buckets, []).append(hashed)
        free = set(range(self.n))
        for bucket, hashes in sorted(members.items(), key=lambda m: -len(m[1])):
            if len(hashes) == 1:
                self.seeds[bucket] = -1 - free.pop()
                continue
            seed = 0
            while len(slots := {self.at(h, seed) for h in hashes}) < len(hashes) or not slots <= free:
                seed += 1
            self.seeds[bucket] = seed
            free -= slots

    def at(self, hashed: int, seed: int) -> int:
        # an odd factor for each seed; the upper half of the product depends on all bits below
        return (hashed * (seed * 0x9E3779B97F4A7C15 | 1) >> 32 & 0xFFFFFFFF) % self.n

    def slot(self, key: bytes) -> int:
        """The slot of a known string; some slot for any other."""
        hashed = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[hashed % self.buckets]
        return -1 - seed if seed < 0 else self.at(hashed, seed)


class Memory(dict):
    """Ids (four bytes each) by word, worked out on first sight. A full memory drops its older half."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MEMORY:
            for old in list(islice(self, MEMORY // 2)):
                del self[old]
        ids = self[word] = self.encode(word)
        return ids


class Ragged(Exception):
    """Several white-space characters in a row, which belong together when a text is cut."""


class Encoder:
    """Encodes and decodes with one vocabulary, given as tokens in the order of their ids."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.hash = PerfectHash(tokens)
        self.slots = [0] * len(tokens)
        for i, token in enumerate(tokens):
            self.slots[self.hash.slot(token)] = i
        self.start()

    def start(self) -> None:
        self.packed = [i.to_bytes(4, "little") for i in range(len(self.tokens))]
        self.ranks = {token: rank for rank, token in enumerate(self.tokens)}
        self.line_end = self.packed[self.ranks[b"\n"]]
        self.merged = Memory(self.merge)
        self.first = Memory(self.word_ids)
        self.later = Memory(lambda word: self.word_ids(word, " "))

    def __getstate__(self) -> dict:
        return {k: self.__dict__[k] for k in ("tokens", "hash", "slots")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self.start()

    def piece_ids(self, piece: str) -> bytes:
        """Ids of a pre-token."""
        data = piece.encode("utf-8", "surrogatepass")
        known = self.slots[self.hash.slot(data)]
        return self.packed[known] if self.tokens[known] == data else self.merged[data]

    def cut(self, text: str) -> bytes:
        """Ids of a text, pre-token by pre-token."""
        return b"".join(map(self.piece_ids, PATTERN.findall(text)))

    def word_ids(self, word: str, space: str = "") -> bytes:
        """Ids of a word and the space before it, if the text may be cut around them."""
        if word.isalpha():  # one pre-token
            return self.piece_ids(space + word)
        if word[:-1].isalpha() and word[-1] in ".,:;!?":
            return self.piece_ids(space + word[:-1]) + self.piece_ids(word[-1])
        if not word or word[0].isspace() or word[-1].isspace():
            raise Ragged
        return self.cut(space + word)

    def merge(self, piece: bytes) -> bytes:
        """Join neighbours, lowest rank first and leftmost among equals, until none is left.

        ``end[i]`` is where the part that starts at byte i ends, 0 if none starts there.
        """
        size, rank = len(piece), self.ranks.get
        end, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(r, i, i + 2) for i in range(size - 1) if (r := rank(piece[i:i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = end[i]
            if not middle or middle == size or end[middle] != stop:
                continue  # one of the two has been joined with another part since
            end[i], end[middle], before[stop] = stop, 0, i
            if stop < size and (r := rank(piece[i:end[stop]])) is not None:
                heappush(heap, (r, i, end[stop]))
            if (j := before[i]) >= 0 and (r := rank(piece[j:stop])) is not None:
                heappush(heap, (r, j, stop))
        ids, i = [], 0
        while i < size:
            ids.append(self.packed[self.ranks[piece[i:end[i]]]])
            i = end[i]
        return b"".join(ids)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text.

        A single space or line end between two words is always a cut, so most texts can be looked up
        word by word; the others are cut as a whole.
        """
        parts = []
        try:
            for line in text.split("\n") if text else ():
                words = line.split(" ")
                parts.append(self.first[words[0]])
                parts += map(self.later.__getitem__, words[1:])
                parts.append(self.line_end)
            ids = b"".join(parts[:-1])
        except Ragged:
            ids = self.cut(text)
        return np.frombuffer(ids, "<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def load_encoder(path: str) -> Encoder:
    """Encoder for a rank file, read where this is called."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    return Encoder([base64.b64decode(token) for token, _ in sorted(ranked, key=lambda r: int(r[1]))])


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Columns that encode and decode with one vocabulary, sent to each worker once."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.shared = spark.sparkContext.broadcast(load_encoder(path or default_vocabulary()))

    def encode(self, text: str | Column) -> Column:
        shared = self.shared
        return per_text(text, lambda t: shared.value.encode(t), IDS)

    def round_trip(self, text: str | Column) -> Column:
        """Ids of a text and the bytes that they decode to, as a struct."""
        shared = self.shared

        def there_and_back(value: str | None) -> dict:
            ids = shared.value.encode(value)
            return {"ids": ids, "decoded": shared.value.decode(ids)}

        return per_text(text, there_and_back, pa.struct([("ids", IDS), ("decoded", pa.binary())]))

    def decode(self, ids: str | Column) -> Column:
        """The bytes of a list of ids; none for null."""
        shared = self.shared

        def run(lists: pa.Array) -> pa.Array:
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            each = np.split(lists.flatten().to_numpy(), ends[:-1])
            return pa.array((shared.value.decode(ids) for ids in each[:len(lists)]), pa.binary())

        return F.arrow_udf(run, BinaryType())(ids)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every row of ``documents``, and digests of its ids and of the bytes
    that they decode to."""
    tokenizer = Tokenizer(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", tokenizer.round_trip("text").alias("made")).select("doc_id", "made.*")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
