"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint holds, for each of 64 bits, what most shingle hashes of the text have
there, so texts that share most shingles differ in few bits. Fingerprints within a
given Hamming distance are linked, and linked documents form a group.

The 64 bits are cut into ``distance + 4`` blocks. Two fingerprints that differ in at
most ``distance`` bits agree in all but ``distance`` blocks, so they meet in at least
one of the shards keyed by the remaining four. All members of a shard agree in these
bits, which bounds its size whatever the corpus holds: at a distance of 2, 22 bits are
left free. Each shard gets a BK-tree, and its members search it. Shards return
memberships in local groups, never pairs, so thousands of near copies cost as many
rows as documents.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from barlake.llm.columns import per_text
from barlake.llm.components import components
from barlake.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: Shingles whose bits are counted at once.
CHUNK = 1 << 15


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are separated by ASCII white space and compared without regard to the case
    of A-Z. A text of fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    ones = sum(np.unpackbits(hashes[i:i + CHUNK].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), CHUNK))
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def block_masks(distance: int) -> list[int]:
    """Masks of which at least one hides every difference of up to ``distance`` bits."""
    cuts = np.linspace(0, 64, distance + 5).astype(int)
    blocks = [(1 << int(end)) - (1 << int(start)) for start, end in zip(cuts, cuts[1:])]
    masks = [sum(kept) for kept in combinations(blocks, 4)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_groups(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one that links of up to ``distance`` bits reach.

    The BK-tree is built and searched in one descent: a node's children are keyed by
    their distance to it, and the fingerprints that are searched for follow only the
    edges within ``distance`` of their own distance to the node.
    """
    parent = np.arange(len(prints))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    stack = [(parent.copy(), parent.copy())]
    while stack:
        subtree, seekers = stack.pop()
        node, below = subtree[0], subtree[1:]
        away = np.bitwise_count(prints[seekers] ^ prints[node]).astype(int)
        for other in seekers[away <= distance]:
            a, b = root(node), root(other)
            parent[max(a, b)] = min(a, b)
        edges = np.bitwise_count(prints[below] ^ prints[node])
        for edge in np.unique(edges):
            if len(following := seekers[np.abs(away - edge) <= distance]):
                stack.append((below[edges == edge], following))
    return np.array([root(i) for i in range(len(prints))])


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of each document (columns ``doc_id, text``).

    Returns ``(doc_id, fingerprint, component_id)``, the latter the smallest document
    id of the group. Texts without words have fingerprint zero and are linked like
    others. Documents without an id belong to the group of their text but never name one.
    """
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def linked(members: list[dict]) -> list[dict]:
        members.sort(key=lambda m: m["first_id"])
        first = close_groups(np.array([m["print"] for m in members], np.int64).view(np.uint64), distance)
        joined = np.bincount(first, minlength=len(first)) > 1
        return [{"node": m["first_id"], "hub": members[f]["first_id"]} for m, f in zip(members, first) if joined[f]]

    memberships = pa.list_(pa.struct([("node", id_type), ("hub", id_type)]))
    prints = materialize(docs.select("doc_id", per_text("text", partial(fingerprint, size=size), pa.int64()).alias("print")))
    # exact copies, and whatever else has the same fingerprint, count once from here on
    firsts = materialize(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(block_masks(distance))])
    shards = (firsts.where("first_id is not null").select("print", "first_id", F.explode(keys).alias("key"))
              .groupBy("key").agg(F.collect_list(F.struct("print", "first_id")).alias("members"))
              .where(F.size("members") > 1))
    groups = components(shards.select(F.explode(per_text("members", linked, memberships)).alias("link")).select("link.*"))
    named = (firsts.join(groups, F.col("first_id") == F.col("node"), "left")
             .select("print", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(named, "print", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``documents``."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
