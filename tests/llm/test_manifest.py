"""The manifest against a plain recursive Merkle tree."""

import hashlib

import pytest
from pyspark.sql import functions as F

from barlake.llm import manifest

ROW = "doc_id long, source string, lang string, n_chars long, text string, tree string, place string, hash int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def climb(hashes):
    """Root, and for each leaf its siblings with their side."""
    paths, level, at = [[] for _ in hashes], hashes, list(range(len(hashes)))
    while len(level) > 1:
        for leaf_no, node in enumerate(at):
            paths[leaf_no] += [(node % 2, level[node ^ 1])] if node ^ 1 < len(level) else []
        level = [digest(*level[i:i + 2]) for i in range(0, len(level), 2)]
        at = [node // 2 for node in at]
    return level[0], paths


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        trees.setdefault(row[2], []).append(row)
    lower = {lang: climb([leaf(r) for r in members]) for lang, members in trees.items()}
    root, upper = climb([subroot for subroot, _ in lower.values()])
    return sorted(((row[0], leaf(row), lower[lang][0], root, digest(*[h for _, h in path + above]), root, True)
                   for (lang, members), above in zip(trees.items(), upper) for row, path in zip(members, lower[lang][1])), key=str)


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    rows = [(i, "s", lang, i, f"text {i}", "x", "y", 1) for lang, n in (("en", 37), (None, 3), ("é", 1), ("zz", 8), ("", 2)) for i in range(n)]
    rows += [(5, None, "en", None, None, "x", "y", 1), (5, "s", "en", 5, "text 5", "x", "y", 1), (None, "s", "en", 1, "", "x", "y", 1)]
    got = manifest.manifest(spark.createDataFrame(rows, ROW).repartition(5))
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def test_a_changed_document_is_found(spark):
    docs = spark.createDataFrame([(i, "s", "en", i, "t", "x", "y", 1) for i in range(9)], ROW)
    changed = manifest.leaf_hash(n_chars=F.when(F.col("doc_id") == 4, F.lit(0)).otherwise(F.col("n_chars")))
    got = {r.doc_id: (r.verified, r.folded_root == r.root) for r in manifest.manifest(docs, changed).collect()}
    assert got == {i: (i != 4, i != 4) for i in range(9)}
    assert manifest.manifest(docs.limit(0)).count() == 0
    one = manifest.manifest(docs.limit(1)).first()
    assert one.root == one.leaf == one.subroot and one.proof_sha256 == digest()
