"""Operators on small tables with nulls, empty and repeated rows, and clashing columns."""

import base64
import math
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import decontamination, language, quality, simhash, toxicity, url_filter
from barlake.llm.components import components
from barlake.llm.html_text import extract_text

DOCS = "doc_id long, text string, lang string, source string, score double, component_id string, n_words string"


def table(spark, texts, langs=None):
    """Documents with further columns named like those that operators compute."""
    return spark.createDataFrame([(i, t, langs[i] if langs else None, None, 9.0, "x", None) for i, t in enumerate(texts)], DOCS)


def words(rng, letters, n):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n))


def test_components_of_a_long_shuffled_path(spark):
    order = list(range(60))
    random.Random(0).shuffle(order)
    links = [(a, b) for a, b in zip(order, order[1:])] + [(b, b) for b in order[1:]] + [(100, 101), (101, 101)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "node long, hub long")).collect()}
    assert got == dict.fromkeys(range(60), 0) | {100: 100, 101: 100}


def test_near_duplicates_of_odd_rows(spark):
    text = words(random.Random(1), "abcdef", 400)
    docs = table(spark, [None, "", text, text, text + " end", "other words here"])
    got = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert got[0] == got[1] == 0 and got[2] == got[3] == 2 and got[5] == 5
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_quality_limits_follow_the_group(spark):
    rng = random.Random(2)
    plain = [words(rng, "abcdefgh", 80) for _ in range(60)]
    docs = table(spark, [*plain, None, "", "a b c " * 40, " # ".join(plain[0].split())])
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert all(got[i].kept for i in range(60))
    assert not any(got[i].kept for i in range(60, 64))
    assert [got[i].base_failed for i in range(60, 64)] == [True, True, True, False]
    assert quality.judge_quality(docs.limit(0)).count() == 0


def test_quality_depends_on_what_is_usual_in_the_group(spark):
    rng = random.Random(3)

    def text(*sizes):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.choice(sizes))) for _ in range(80))

    texts = [text(4, 5) for _ in range(60)] + [text(7, 8) for _ in range(60)]
    sample = text(6, 7)
    got = {r.doc_id: r.kept for r in quality.judge_quality(table(spark, [*texts, sample, sample], ["aa"] * 60 + ["bb"] * 60 + ["aa", "bb"])).collect()}
    assert got == dict.fromkeys(range(120), True) | {120: False, 121: True}


def test_quality_limits_equal_blended_quantiles(spark):
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdeFG", k=rng.randrange(2, 12))) for _ in range(60)) for _ in range(150)]
    docs = table(spark, texts).withColumn("source", F.when(F.col("doc_id") < 30, "small").otherwise("large"))
    judged = quality.judge_quality(docs)
    measured, got = judged.toPandas(), {r.of_source: r.asDict() for r in quality.limits(judged).collect()}

    def limit(values, margin):
        middle, high = (sorted(values)[math.ceil(q * len(values)) - 1] for q in (0.5, quality.HIGH))
        return high + max(margin, quality.REACH * (high - middle))

    for source, own in measured.groupby("source"):
        share = len(own) / (len(own) + quality.LANGUAGE_WEIGHT)
        for m, margin in quality.MARGINS.items():
            assert got[source][f"max_{m}"] == pytest.approx(share * limit(own[m], margin) + (1 - share) * limit(measured[m], margin))


def test_listed_hosts_are_exact(spark):
    hosts = [f"h{i}.example.com" for i in range(3000)]
    pages = spark.createDataFrame([(i, f"https://{h.upper()}/x?y") for i, h in enumerate(hosts)] + [(-1, None), (-2, "no url")],
                                  "page_id long, url string")
    listed = spark.createDataFrame([(h,) for h in hosts[::7]] * 2 + [(None,)], "host string")
    got = {r.page_id: (r.host, r.path, r.verdict) for r in url_filter.filter_urls(pages, listed).collect()}
    assert got == {i: (h, "/x", "allow" if i % 7 else "block") for i, h in enumerate(hosts)} | dict.fromkeys((-1, -2), ("", "", "allow"))


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://a.net/x", "net/", "block"), ("http://www.example.net/en/1", "example.net/en/", "allow"),
    ("http://badexample.net/en/1", "net/", "block"), ("http://a.net", None, "allow"), ("http://b.org/fr/", "org/fr/", "allow")])
def test_longest_rule_wins(spark, url, rule, verdict):
    row = url_filter.filter_urls(spark.createDataFrame([(1, url)], "page_id long, url string"),
                                 spark.createDataFrame([], "host string")).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_benchmark_items_are_found_whole(spark):
    rng = random.Random(4)
    items = [words(rng, "abcdefghij", 30) + ". " + words(rng, "klmnop", 7) + "." for _ in range(40)]
    filler = words(rng, "abcdefghijklmnop", 3000)
    texts = [f"{filler[:k * 173]} {item} {filler[k * 173:]}" for k, item in enumerate(items)] + [None, "", filler, items[0][:90]]
    found = decontamination.find_benchmark_items(
        table(spark, texts), spark.createDataFrame([*enumerate(items), (90, None), (91, "too short")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(40)]


def test_splitting_the_benchmark_or_the_work_changes_no_score(spark, monkeypatch):
    rng = random.Random(9)
    items = [words(rng, "abcdefghij", rng.randrange(20, 60)) + ". " + words(rng, "klmnop", 7) + "." for _ in range(60)]
    texts = [" ".join([*rng.sample(items, 5), words(rng, "abcdefghij", 500)]) for _ in range(20)]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")

    def found():
        rows = decontamination.find_benchmark_items(table(spark, texts), benchmark).collect()
        return {(r.doc_id, r.item_id): (round(r.score, 5), r.question, r.answer) for r in rows}

    whole = found()
    assert len(whole) >= 100
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 25)
    monkeypatch.setattr(decontamination, "SLICE", 50)
    assert found() == whole


@pytest.mark.parametrize("end", ["\n---", ". ?", "\n***\n!"])
def test_benchmark_items_may_end_without_words(end):
    item = "which of these rivers is the longest one. the second of them" + end
    index = decontamination.Index([(1, item), (2, "one two three four five six" + end)])
    found = index.search([f"before {item} after", "before one two three four five six after", "which of these rivers"])
    assert [[hit["item_id"] for hit in hits] for hits in found] == [[1], [2], []]


def test_short_and_unspaced_benchmark_items_are_found():
    items = ["Who wrote it? Ada", "seven", "長い川はどれですか。二番目の川です。", "แม่น้ำสายใดยาวที่สุด", "?!", "水"]
    texts = [f"so: {item}, then more" for item in items[:4]] + ["who, as Ada says, wrote it", "一番目の川は長いです。", "seventy", "?!"]
    found = decontamination.Index(list(enumerate(items))).search(texts)
    assert [[hit["item_id"] for hit in hits] for hits in found] == [[0], [1], [2], [3], [], [], [], []]
    # the same clause inside longer ones
    assert decontamination.Index([(0, items[2])]).search([f"昔々{items[2][:-1]}と言った"])[0]


def test_pipeline_filters_rows_not_ids(spark, tmp_path):
    rng = random.Random(6)
    item, good, other = (words(rng, "abcdefgh", 90) for _ in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, "junk"), (None, good), (3, good), (3, good), (5, other), (5, "junk"), (None, f"x {item}"), (7, f"y {item}")]
    clashing = ", ".join(f"{name} string" for name in ("file", "row", "place", "number", "doc", "`a.b`", "component_id"))
    docs = spark.createDataFrame([(i, t, "aa", None, *"abcdefg") for i, t in rows], f"doc_id long, text string, lang string, source string, {clashing}")
    for stage in (corpus_pipeline.good_quality, corpus_pipeline.distinct_texts, corpus_pipeline.unseen_benchmarks):
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == ["doc_id", "text", "lang", "source", "file", "row", "place", "number", "doc", "a.b", "component_id"]
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == [(3, good), (5, other)]


def test_language_and_toxicity_learn_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "hijklmno", "cc": "opqrstuv"}
    langs = [lang for lang in letters for _ in range(60)]
    docs = table(spark, [words(rng, letters[lang], 30) for lang in langs] + [None, "12 !"], [*langs, None, None])
    model = language.train_language(docs.where("doc_id % 3 > 0"))
    got = {r.doc_id: r.lang for r in language.identify_language(docs, model).collect()}
    assert got == dict(enumerate([*langs, "und", "und"]))

    # made-up insults stand for toxic words
    toxic = [i % 4 == 0 for i in range(400)]
    docs = table(spark, [words(rng, "abcdefgh", 40) + (" zorkwit zorkface" if t else "") for t in toxic])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(1, None)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels.where("doc_id < 300"))
    assert model.score("abc zorkwitt bad fed") > 0.5 > model.score("abc bad fed had")
    right = sum((r.score >= 0.5) == toxic[r.doc_id] for r in toxicity.score_toxicity(docs, model).where("doc_id >= 300").collect())
    assert right >= 97


def test_models_without_examples(spark):
    docs = table(spark, ["some text", None])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, none)).collect())
    assert {r.lang for r in language.identify_language(docs, language.train_language(docs)).collect()} == {"und"}


def test_pages_follow_their_host(spark):
    body = "<div class=main><p>{}</p></div><div class=extra><p>{}</p></div>"
    pages = [(i, "http://a.b/x", body.format("long text " * 9, "short")) for i in range(3)]
    pages += [(3, "http://a.b/y", body.format("brief", "much longer text " * 9)), (4, None, None)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "brief" and got[4] == ""


def test_pipeline_tokens_give_back_the_text(spark, monkeypatch, tmp_path):
    # a vocabulary of single bytes and one pair
    tokens = [bytes([b]) for b in range(256)] + [b"ab"]
    path = tmp_path / "byte_bpe_50k.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    docs = table(spark, ["abba é\n", "", None, "token = abcdefgh12345"])  # the last holds a made-up secret
    got = {r.doc_id: r for r in corpus_pipeline.token_ids(spark, corpus_pipeline.no_secrets(spark, docs, ""), "").collect()}
    assert got[0].ids == [256, 98, 97, 32, 195, 169, 10] and [got[i].n_tokens for i in (1, 2)] == [0, 0]
    assert all(r.intact for r in got.values())
    assert b"abcdefgh" not in bytes(i for i in got[3].ids if i < 256)
