"""Groups by shingle overlap against a comparison of all pairs."""

import random

import pytest

from barlake.llm import minhash

DOCS = "doc_id long, text string, node long, n_shingles string, key string"


def plain_groups(rows, percent=85):
    """Smallest id that links reach, from all pairs of rows."""
    sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        size = min(3, len(words))
        sets.append((doc_id, {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()))
    group = {doc_id: doc_id for doc_id, _ in sets}
    for a, x in sets:
        for b, y in sets:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc_id: (len(items), group[doc_id]) for doc_id, items in sets}


def near_copies(rng, base, n, most):
    """Copies of a text with up to ``most`` words exchanged."""
    for _ in range(n):
        words = base.split()
        for _ in range(rng.randrange(most + 1)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
        yield " ".join(words)


@pytest.mark.parametrize("cell", [1 << 20, 300])
def test_groups_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(minhash, "CELL", cell)
    rng = random.Random(1)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [None, "", " \n ", "one", "One", "one two", "a b c", "A  b\tc", "a b c d", "b c a b c"]
    for n in (30, 80, 300):
        base = " ".join(f"w{rng.randrange(500)}" for _ in range(n))
        texts += near_copies(rng, base, 60, n // 12)
    texts += [f"{passage} " + " ".join(f"q{rng.randrange(9999)}" for _ in range(rng.choice((3, 90)))) for _ in range(60)]
    rng.shuffle(texts)
    rows = [(i, t, 1, "x", "y") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    want = plain_groups(rows)
    assert got == want
    assert len({c for _, c in want.values()}) not in (1, len(rows))


def test_odd_rows(spark):
    text = " ".join(map(str, range(40)))
    rows = [(None, text), (3, text), (3, text), (2, text + " end"), (None, "alone"), (None, None), (7, None)]
    got = minhash.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 38, 2, False), (3, 38, 2, False), (3, 38, 2, False), (2, 39, 2, True), (None, 1, None, False), (None, 0, None, False), (7, 0, 7, True)], key=str)
    assert minhash.similar_documents(got.selectExpr("doc_id", "string(null) text").limit(0)).count() == 0
