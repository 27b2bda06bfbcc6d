"""Find benchmark items inside documents.

The items are put into an inverted index with BM25 weights, and every passage of every
document is a query. A passage of twice the longest item's length starts at each such
length, so each occurrence lies whole in one of them. Weights are divided by the score
that an item gives itself, so a score is the share of the item's information that the
passage holds, and one threshold suits all items.

Items are stored in blocks, and each term has its highest weight per block. As in
block-max WAND, a passage is scored only against blocks whose summed maxima reach the
threshold, which loses nothing; passages are taken many at a time, so the sums are
array operations. Items above the threshold are then compared word by word, the
question and the answer each on its own. Items shorter than a shingle count only where
all their words follow each other.

In scripts written without spaces, such as Chinese or Thai, every character is a word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_type

from barlake.llm.columns import per_text
from barlake.session import materialize

WORDS = re.compile(r"\w+")

#: Thai, Lao, Burmese, Khmer, Tai scripts, kana, Chinese characters and Javanese.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff"
            "\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORDS_OR_CHARACTERS = re.compile(rf"[^\W{UNSPACED}]+|(?=\w)[{UNSPACED}]")

#: BM25 parameters.
K1, B = 1.2, 0.75

#: Least share of an item's information in a passage that is compared with it.
MIN_SCORE = 0.6

#: Least share of the question's and of the answer's shingles in the passage.
MIN_OVERLAP = 0.8
SHINGLE = 5

BLOCK = 8

#: Documents whose passages are scored together.
BATCH = 64

#: Items in one index (some 100 MB at most); more are searched in several passes, with the same results.
INDEX_ITEMS = 50_000

#: Sums and list entries worked on at once (some 100 MB), however long the texts and the list are.
SLICE = 500_000


def words_of(text: str | None) -> list[str]:
    text = (text or "").lower()
    return (WORDS_OR_CHARACTERS if HAS_UNSPACED.search(text) else WORDS).findall(text)


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Five-word windows; the whole of a shorter text."""
    size = min(SHINGLE, len(words)) or 1
    return set(zip(*(words[i:] for i in range(size))))


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence or line with a word is its answer; one of a single sentence,
    or shorter than a shingle, is both."""
    if len(words_of(text)) < SHINGLE:
        return text, text
    parts = [part for part in re.split(r"(?<=[.!?])\s+|\n+", text) if WORDS.search(part)]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, text)


class Lists:
    """Lists of (target, weight), one per term, in one array each."""

    def __init__(self, entries: list[dict[int, float]]):
        self.starts = np.cumsum([0] + [len(e) for e in entries])
        self.targets = np.array([t for e in entries for t in e], np.int64)
        self.weights = np.array([w for e in entries for w in e.values()], np.float32)

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in ``terms`` and place in the lists of every entry of the terms' lists."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        owner = np.repeat(np.arange(len(terms)), sizes)
        first = np.cumsum(sizes) - sizes
        return owner, np.arange(len(owner)) + np.repeat(self.starts[terms] - first, sizes)


@dataclass
class Statistics:
    """What BM25 weights need to know of all items, of which an index may hold a part."""

    items: int
    mean_words: float
    most_words: int
    #: In how many items each word occurs.
    found_in: dict[str, int]

    @classmethod
    def of(cls, texts: Iterable[str]) -> Statistics:
        words = [found for text in texts if (found := words_of(text))]
        sizes = [len(w) for w in words]
        return cls(len(words), sum(sizes) / max(1, len(sizes)), max(sizes, default=1), Counter(w for found in words for w in set(found)))


class Index:
    """Inverted index of items given as (id, text), which are all items unless statistics of more are given."""

    def __init__(self, items: list[tuple], known: Statistics | None = None):
        known = known or Statistics.of(text for _, text in items)
        items = [(i, text, words) for i, text in items if (words := words_of(text))]
        self.ids = [i for i, _, _ in items]
        self.parts = [tuple(shingles(words_of(part)) for part in question_and_answer(text)) for _, text, _ in items]
        self.stride = known.most_words
        counts = [Counter(words) for _, _, words in items]
        self.terms = {word: i for i, word in enumerate(dict.fromkeys(word for c in counts for word in c))}
        postings: list[dict[int, float]] = [{} for _ in self.terms]
        for item, count in enumerate(counts):
            norm = K1 * (1 - B + B * count.total() / known.mean_words)
            weights = {w: np.log1p((known.items - known.found_in[w] + 0.5) / (known.found_in[w] + 0.5)) * n / (n + norm)
                       for w, n in count.items()}
            own = sum(weights.values())
            for word, weight in weights.items():
                postings[self.terms[word]][item] = weight / own
        maxima: list[dict[int, float]] = [defaultdict(float) for _ in self.terms]
        for term, posting in enumerate(postings):
            for item, weight in posting.items():
                maxima[term][item // BLOCK] = max(maxima[term][item // BLOCK], weight)
        self.postings, self.maxima = Lists(postings), Lists(maxima)

    def passages(self, docs: list[list[str]]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
        """Distinct (passage, term) pairs of documents, and each passage's document and start."""
        cells, terms, origin = [], [], []
        for doc, words in enumerate(docs):
            known = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
            at = np.flatnonzero(known >= 0)
            cells.append(len(origin) + 1 + at // self.stride)
            terms.append(known[at])
            # one more cell than the text has: the first passage starts before it
            origin += [(doc, (cell - 1) * self.stride) for cell in range(-(-len(words) // self.stride) + 1)]
        cell, term = np.concatenate(cells), np.concatenate(terms)
        keys = np.unique(np.concatenate([cell * len(self.terms) + term, (cell - 1) * len(self.terms) + term]))
        return keys // len(self.terms), keys % len(self.terms), origin

    def candidates(self, docs: list[list[str]]) -> Iterator[tuple[int, int, int, float]]:
        """(document, start, item, score) of every passage and item at or above the threshold."""
        passage, term, origin = self.passages(docs)
        blocks = -(-len(self.ids) // BLOCK)
        # passages are scored in runs of bounded work; a passage needs a sum per block and the entries of its terms
        work = np.bincount(passage, np.diff(self.maxima.starts)[term], len(origin)) + blocks
        run = (np.cumsum(work) // SLICE).astype(np.int64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1, [len(origin)]])
        for first, last in zip(edges[:-1].tolist(), edges[1:].tolist()):
            part = slice(*np.searchsorted(passage, [first, last]))
            for at, item, score in self.score(passage[part] - first, term[part], last - first):
                yield (*origin[first + at], item, score)

    def score(self, passage: np.ndarray, term: np.ndarray, passages: int) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) at or above the threshold, given the distinct terms of each passage."""
        blocks = -(-len(self.ids) // BLOCK)
        owner, at = self.maxima.expand(term)
        reach = np.bincount(passage[owner] * blocks + self.maxima.targets[at], self.maxima.weights[at], passages * blocks)
        hopeful = (reach >= MIN_SCORE).reshape(-1, blocks)
        left = hopeful.any(1)[passage]
        passage, term = passage[left], term[left]
        owner, at = self.postings.expand(term)
        kept = hopeful[passage[owner], self.postings.targets[at] // BLOCK]
        pairs, which = np.unique(passage[owner[kept]] * len(self.ids) + self.postings.targets[at[kept]], return_inverse=True)
        scores = np.bincount(which, self.postings.weights[at[kept]], len(pairs))
        for pair, score in zip(pairs[scores >= MIN_SCORE].tolist(), scores[scores >= MIN_SCORE].tolist()):
            yield (*divmod(pair, len(self.ids)), score)

    def search(self, texts: list[str | None]) -> list[list[dict]]:
        """Verified items of each text, each with its best passage."""
        docs = [words_of(text) for text in texts]
        found: list[dict[int, dict]] = [{} for _ in docs]
        at = None
        for doc, start, item, score in self.candidates(docs) if self.ids else ():
            if at != (at := (doc, start)):  # items of one passage follow each other
                words = docs[doc][max(0, start):start + 2 * self.stride]
                passage = shingles(words)
            question, answer = (len(part & passage) / len(part) if len(next(iter(part))) == SHINGLE
                                else float(self.holds(words, part)) for part in self.parts[item])
            if min(question, answer) >= MIN_OVERLAP and score > found[doc].get(item, {"score": 0})["score"]:
                found[doc][item] = {"item_id": self.ids[item], "score": score, "question": question, "answer": answer}
        return [list(items.values()) for items in found]

    @staticmethod
    def holds(passage: list[str], part: set[tuple[str, ...]]) -> bool:
        """Whether the passage has the words of a part that is shorter than a shingle, in order."""
        words = next(iter(part))
        return words in zip(*(passage[i:] for i in range(len(words))))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id, text``) inside documents (``doc_id, text``).

    Returns ``(doc_id, item_id, score, question, answer)`` for each document and item
    found in it. Documents without an item, null and empty texts among them, have no row.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    words = materialize(items.select("item_id", "text", per_text("text", words_of, pa.list_(pa.string())).alias("words"))
                        .where(F.size("words") > 0))
    size = F.size("words")
    total = words.agg(F.count("*").alias("items"), F.avg(size).alias("mean"), F.max(size).alias("most")).first()
    found_in = materialize(words.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count())
    passes = max(1, -(-total["items"] // INDEX_ITEMS))
    kind = pa.list_(pa.struct([("item_id", to_arrow_type(benchmark.schema["item_id"].dataType)), ("score", pa.float64()),
                               ("question", pa.float64()), ("answer", pa.float64())]))

    def found(part: int) -> DataFrame:
        held = words.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part)
        rows = held.select("item_id", "text").orderBy("item_id", "text").collect()
        counts = found_in.join(held.select(F.explode("words").alias("word")), "word", "left_semi").collect()
        known = Statistics(total["items"], total["mean"] or 1.0, total["most"] or 1, {r["word"]: r["count"] for r in counts})
        index = spark.sparkContext.broadcast(Index([tuple(r) for r in rows], known))

        def search(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays([pa.array(index.value.search(texts[i:i + BATCH].to_pylist()), kind)
                                     for i in range(0, len(texts), BATCH)] or [pa.array([], kind)])

        return docs.select("doc_id", F.explode(F.arrow_udf(search, from_arrow_type(kind))("text")).alias("hit"))

    return reduce(DataFrame.unionAll, map(found, range(passes))).select("doc_id", "hit.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a row of ``documents``."""
    return find_benchmark_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
