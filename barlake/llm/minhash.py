"""Near-duplicate documents by the shingles they share, found through MinHash signatures.

Each of a signature's coordinates is the least value of one hash function over the
document's shingles, so two documents agree there as often as their sets overlap.

- Documents with the same set count once from the start.
- Every coordinate-value pair has a list of the documents that have it. Documents that
  agree in ``MATCHES`` coordinates also meet in the lists of their ``COORDINATES -
  MATCHES + 1`` rarest pairs, so only these are posted, and the long lists that common
  passages cause are skipped.
- Within a list the agreeing coordinates are counted. A document that has been reached is
  not compared again, and what leaves a list are memberships in groups, never pairs.
- In the groups that this gives, links are confirmed on the full sets, again without pairs.

Large lists and groups are cut into cells, and each task compares two of them, so none
holds more than it can.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from barlake.llm.columns import per_text
from barlake.llm.components import components
from barlake.session import materialize

SHINGLE_WORDS = 3

#: Smallest intersection, in hundredths of the union, at which two sets are linked.
PERCENT = 85

#: Sets at that limit agree in fewer coordinates than this once in 1.7 million cases.
COORDINATES = 32
MATCHES = 16

#: Shingles, or signature values, in a cell.
CELL = 1 << 20

#: Shingles whose values are worked out at once.
CHUNK = 1 << 15

FACTORS = np.random.default_rng(42).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of a text's word shingles as distinct 64-bit hashes.

    Words are separated by ASCII white space and compared without regard to the case of
    A-Z. A text of fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(size, len(words))
    found = zip(*(words[i:] for i in range(size)))
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(s)) for s in found), np.uint64)).view(np.int64)


def signature(items: np.ndarray) -> np.ndarray:
    """For each coordinate its least value, with the coordinate's number in the last eight bits."""
    items = items.view(np.uint64)
    least = np.min([(items[i:i + CHUNK, None] * FACTORS).min(0) for i in range(0, len(items), CHUNK)], axis=0)
    return (least >> np.uint64(8) << np.uint64(8) | np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


SKETCH = pa.struct([("n_shingles", pa.int64()), ("print", pa.binary()), ("signature", pa.list_(pa.int64()))])


def sketch(text: str | None, size: int) -> dict:
    """Size, identity and signature of a text's set; the latter two are null if it is empty."""
    items = shingles(text, size)
    if not len(items):
        return {"n_shingles": 0}
    return {"n_shingles": len(items), "print": xxhash.xxh3_128_digest(items.tobytes()), "signature": signature(items)}


def agree(common: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Whether signatures with so many common values may belong to similar sets."""
    return common >= MATCHES


def overlap(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether the common items are enough, given the size of one set and those of others."""
    return 100 * common >= percent * (size + sizes - common)


def first_reached(items: np.ndarray, sizes: np.ndarray, linked: Callable) -> np.ndarray:
    """For each set the first one that links reach; ``items`` holds the sets one after the other."""
    values, codes = np.unique(items, return_inverse=True)
    owners, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes)
    first, own = np.full(len(sizes), -1), codes
    for seed in range(len(sizes)):
        if first[seed] >= 0:
            continue
        first[seed], reached = seed, [seed]
        while reached and (first < 0).any():
            at = reached.pop()
            marks = np.zeros(len(values), bool)
            marks[own[ends[at] - sizes[at]:ends[at]]] = True
            common = np.bincount(owners[marks[codes]], minlength=len(sizes))
            new = np.flatnonzero((first < 0) & linked(common, sizes[at], sizes))
            if len(new):
                first[new] = seed
                reached.extend(new)
                rest = first[owners] < 0
                owners, codes = owners[rest], codes[rest]
    return first


def memberships(members: Column, linked: Callable, id_type: pa.DataType) -> Column:
    """Links ``(node, hub)`` of the groups in a list of ``(node, items)``; nodes without a partner have none."""
    kind = pa.list_(pa.struct([("node", id_type), ("hub", id_type)]))

    def groups(lists: pa.Array) -> pa.Array:
        found = []
        for part in (lists[i].values for i in range(len(lists))):
            nodes, items = part.field("node"), part.field("items")
            first = first_reached(items.flatten().to_numpy(), np.diff(items.offsets.to_numpy()), linked)
            joined = np.flatnonzero(np.bincount(first, minlength=len(first))[first] > 1)
            pairs = zip(nodes.take(joined).to_pylist(), nodes.take(first[joined]).to_pylist())
            found.append([{"node": node, "hub": hub} for node, hub in pairs])
        return pa.array(found, kind)

    return F.arrow_udf(groups, from_arrow_type(kind))(members)


def in_cells(members: DataFrame, weight: Column) -> DataFrame:
    """Members ``(key, node)`` with the pairs of cells of their key in which they take part (column ``cells``).

    A key's weight decides the number of its cells. Any two members meet in one pair.
    """
    totals = members.groupBy("key").agg(F.ceil(F.sum(weight) / CELL).alias("parts"), F.count("*").alias("rows")).where("rows > 1")
    own = F.pmod(F.xxhash64("node"), "parts")
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda c: F.struct(F.least(c, own), F.greatest(c, own)))
    return members.join(totals.drop("rows"), "key").withColumn("cells", F.explode(pairs)).drop("parts")


def groups_of(members: DataFrame, linked: Callable) -> DataFrame:
    """Connected components over all lists of members ``(key, cells, node, items)``."""
    id_type = to_arrow_type(members.schema["node"].dataType)
    lists = (members.groupBy("key", "cells").agg(F.collect_list(F.struct("node", "items")).alias("members"))
             .where(F.size("members") > 1))
    return components(lists.select(F.explode(memberships(F.col("members"), linked, id_type)).alias("link")).select("link.*"))


def rarest(signatures: DataFrame) -> DataFrame:
    """Postings ``(key, node, items)`` of each signature under its rarest values.

    Values that no other signature has come first in the order and are not posted;
    ``items`` holds the others.
    """
    values = signatures.select("node", F.explode("signature").alias("key"))
    shared = values.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    ranked = (values.join(shared, "key").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("rows", "key"))).alias("ranked")))
    posted = F.size("ranked") - (MATCHES - 1)
    keys = F.transform("ranked", lambda value: value["key"])
    return ranked.where(posted > 0).select("node", keys.alias("items"), F.explode(F.slice(keys, 1, posted)).alias("key"))


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group of each document (columns ``doc_id, text``) by the overlap of shingle sets.

    Returns ``(doc_id, n_shingles, component_id, kept)``: the size of the set, the
    smallest document id of the group, and whether that is the document's own. Texts that
    are null or without words have no shingles and are alone. Rows that share an id are
    linked with whatever one of them is. Documents without an id belong to the group of
    a document with the same set, if there is one, and are never kept.
    """
    sets = materialize(docs.select("doc_id", per_text("text", partial(sketch, size=size), SKETCH, once=True).alias("set"))
                       .select("doc_id", "set.*"))
    firsts = materialize(sets.where("print is not null and doc_id is not null").groupBy("print")
                         .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    posts = materialize(rarest(firsts))
    near = groups_of(in_cells(posts, F.lit(COORDINATES)), agree)
    near = near.join(firsts.select("node", "n_shingles"), "node").withColumnRenamed("component", "key")
    items = per_text("text", partial(shingles, size=size), pa.list_(pa.int64()))
    full = (docs.select(F.col("doc_id").alias("node"), "text").join(in_cells(near, F.col("n_shingles")), "node")
            .select("key", "cells", "node", items.alias("items")))
    groups = groups_of(full, partial(overlap, percent=percent))
    named = firsts.join(groups, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return (sets.join(named, "print", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of every row of ``documents``."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
