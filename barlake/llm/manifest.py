"""A Merkle tree over a data set, with a proof for every document.

The documents of each language are the leaves of a tree, and the roots of these trees
are the leaves of one more, whose root stands for the whole data set. A document's
proof holds the hashes beside its path to the root: with them anyone can tell whether
the document is unchanged, without seeing the others.

Nodes of a level are rows in order. A node's neighbours in its run are rows at a fixed
distance, so lag and lead give the siblings, and the row of a run's first child hashes
the parent. Trees are climbed in chunks of ``2 ** LEVELS`` neighbouring nodes, which no
run crosses, so no window holds more rows than that, however large a language is. What
remains of the chunks is climbed in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.session import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels of a chunk; runs have two nodes.
LEVELS = 10


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts' text, one after the other."""
    return F.sha2(F.concat(*parts), 256)


def leaf_hash(**changed: Column) -> Column:
    """Hash of a document; each value follows its length in bytes, so no two documents have the same text to hash."""
    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*map(field, FIELDS))


def placed(nodes: DataFrame, *order: str) -> DataFrame:
    """Nodes with their place in their tree, in the given order, and the tree's size (``place``, ``size``).

    Rows are cut into ranges by value and counted, and each range goes on where the
    one before it ended.
    """
    by = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = materialize(nodes.repartitionByRange(parts, *by).withColumn("part", F.spark_partition_id()))
    counts = ranges.groupBy("tree", "part").agg(F.count("*").alias("rows"))
    of_tree = Window.partitionBy("tree")
    before = F.sum("rows").over(of_tree.orderBy("part")) - F.col("rows")
    counts = counts.select("tree", "part", before.alias("before"), F.sum("rows").over(of_tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*by[1:]))
    return (ranges.withColumn("within", within).join(counts, ["tree", "part"])
            .withColumn("place", F.col("before") + F.col("within") - 1).drop("part", "before", "within"))


def climbed(nodes: DataFrame) -> DataFrame:
    """Nodes ``(tree, place, size, hash)`` with the root of their tree and the path to it.

    ``path`` lists the siblings of the node and of those above it, from the bottom up:
    ``left`` tells whether the sibling stands on the left, and ``hash`` is empty if the
    node is alone in its run. A tree of one node has it as its root and an empty path.
    """
    nodes = nodes.withColumn("chunk", F.shiftright("place", LEVELS))
    row = Window.partitionBy("tree", "chunk").orderBy("place")
    for level in range(LEVELS):
        node, width = F.col(f"node{level}" if level else "hash"), 1 << level
        first, slot = F.col("place") % width == 0, F.shiftright("place", level) % 2
        after, before = F.lead(node, width).over(row), F.lag(node, width).over(row)
        sibling = F.coalesce(F.when(slot == 0, after).otherwise(before), F.lit(""))
        nodes = nodes.withColumn(f"sibling{level}", F.when(first, sibling))
        parent = F.when(F.col("size") > width, digest(node, F.col(f"sibling{level}"))).otherwise(node)
        nodes = nodes.withColumn(f"node{level + 1}", F.when(F.col("place") % (2 * width) == 0, parent))
    # the siblings of a node above stand in the row of its first leaf
    so_far = row.rowsBetween(Window.unboundedPreceding, 0)
    steps = [F.when(F.col("size") > (1 << k), F.struct((F.shiftright("place", k) % 2 == 1).alias("left"),
                                                      F.last(f"sibling{k}", True).over(so_far).alias("hash")))
             for k in range(LEVELS)]
    top = F.first(f"node{LEVELS}").over(row.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    made = [f"{name}{k}" for k in range(LEVELS) for name in ("sibling", "node")][2:]
    chunks = nodes.withColumns({"path": F.array_compact(F.array(*steps)), "root": top}).drop("sibling0", f"node{LEVELS}", *made)
    above = F.ceil(F.col("size") / (1 << LEVELS))
    if nodes.where(above > 1).isEmpty():
        return chunks.drop("chunk")
    chunks = materialize(chunks)
    tops = chunks.where(F.col("place") % (1 << LEVELS) == 0).select(
        "tree", F.col("chunk").alias("place"), above.alias("size"), F.col("root").alias("hash"))
    upper = climbed(tops).select("tree", F.col("place").alias("chunk"), F.col("path").alias("upper"), F.col("root").alias("peak"))
    return (chunks.join(upper, ["tree", "chunk"]).withColumns({"path": F.concat("path", "upper"), "root": F.col("peak")})
            .drop("chunk", "upper", "peak"))


def folded(leaf: Column, path: Column) -> Column:
    """The root to which a leaf leads along a path."""
    return F.aggregate(path, leaf, lambda node, side: F.when(side["left"], digest(side["hash"], node)).otherwise(digest(node, side["hash"])))


def manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Leaf, root of the language, root of all and proof of each document (columns ``FIELDS``).

    ``received`` is the leaf hash of the document as someone got it, by default the
    document itself; ``folded_root`` is the root to which it leads, and ``verified``
    tells whether that is the right one. Every row is a leaf. Rows of one language that
    share their id stand in the order of their hashes; documents without a language have
    a tree of their own, which comes first, as do rows without an id. An empty table has
    no root and gives no rows. Other columns are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaf = leaf_hash()
    leaves = docs.select("doc_id", tree.alias("tree"), leaf.alias("hash"),
                         (leaf if received is None else received).alias("received"))
    lower = materialize(climbed(placed(leaves, "doc_id", "hash")))
    # one row for each language: the leaves of the upper tree
    subroots = lower.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("hash"))
    upper = climbed(placed(subroots, "name")).select(
        F.col("name").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("whole"))
    path = F.concat("path", "upper")
    return (lower.join(upper, "tree")
            .select("doc_id", F.col("hash").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
                    F.sha2(F.array_join(F.transform(path, lambda side: side["hash"]), ""), 256).alias("proof_sha256"),
                    folded(F.col("received"), path).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
