"""Hashed character n-grams of words, and bags of them for linear models in numpy."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets into which n-grams are hashed (a power of two).
BUCKETS = 1 << 17

NOT_LETTERS = re.compile(r"[\W\d_]+")

#: A text as its distinct n-gram buckets and their shares of all its n-grams.
BAG = pa.struct([("ids", pa.list_(pa.int32())), ("shares", pa.list_(pa.float32()))])


def ngram_ids(text: str | None, sizes: tuple[int, ...]) -> np.ndarray:
    """Bucket of every n-gram inside a word of the text, repeats included.

    Words are runs of letters, in lower case; a space at either end of a word counts as
    a character, so beginnings and ends are told apart from the middle.
    """
    letters = NOT_LETTERS.sub(" ", f" {text or ''} ".lower())
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32)
    gaps = codes == ord(" ")
    hashed, broken, found = codes, np.zeros(len(codes), bool), []
    for size in range(2, max(sizes) + 1):
        hashed = hashed[:-1] * np.uint32(16777619) + codes[size - 1:]
        broken = broken[:-1] | gaps[size - 2:-1] if size > 2 else broken[:-1]
        if size in sizes:
            mixed = hashed[~broken]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(2654435761)
            found.append((mixed ^ (mixed >> np.uint32(13))) & np.uint32(BUCKETS - 1))
    return np.concatenate(found).astype(np.int32)


def bag(text: str | None, sizes: tuple[int, ...]) -> dict:
    """The text as a bag (see ``BAG``)."""
    ids, counts = np.unique(ngram_ids(text, sizes), return_counts=True)
    return {"ids": ids, "shares": (counts / max(1, counts.sum())).astype(np.float32)}


@dataclass
class Bags:
    """Bags of several texts, one after the other."""

    ids: np.ndarray
    shares: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> Bags:
        bags = column.combine_chunks()
        ids, shares = bags.field("ids"), bags.field("shares")
        return cls(ids.flatten().to_numpy(), shares.flatten().to_numpy(), ids.offsets.to_numpy())

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Bags:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Bags(self.ids[at], self.shares[at], starts)

    def means(self, table: np.ndarray) -> np.ndarray:
        """Mean of each bag's rows of the table, by their shares."""
        weighted = table[self.ids] * self.shares[:, None]
        return np.add.reduceat(weighted, self.starts[:-1], axis=0)

    def spread(self, slopes: np.ndarray) -> np.ndarray:
        """Slopes for the table, given those for each bag's mean."""
        rows = np.repeat(np.arange(len(self)), np.diff(self.starts))
        return np.stack([np.bincount(self.ids, self.shares * column[rows], BUCKETS) for column in slopes.T], axis=1)


class Adagrad:
    """Steps that shrink with the squared slopes seen so far."""

    def __init__(self, value: np.ndarray, rate: float):
        self.value, self.rate, self.seen = value, rate, np.full_like(value, 1e-8)

    def step(self, slope: np.ndarray) -> None:
        self.seen += slope * slope
        self.value -= self.rate * slope / np.sqrt(self.seen)


def sample_per_class(df: DataFrame, label: str, key: str | Column, size: int) -> DataFrame:
    """About ``size`` rows of each label, the same ones whatever the partitioning."""
    counts = df.groupBy(label).count().collect()
    chance = F.lit(0.0)
    for row in counts:
        chance = F.when(F.col(label) == row[label], size / row["count"]).otherwise(chance)
    return df.where(F.pmod(F.xxhash64(F.col(key) if isinstance(key, str) else key), F.lit(1 << 30)) < chance * (1 << 30))
