"""Identify a text's language with error-correcting output codes.

Every language has a codeword. For each bit a binary classifier on character n-grams
tells the languages with a one from those with a zero. A text gets the language whose
codeword costs its bits least, each bit's loss weighted by how reliable its classifier
is; a wrong bit is outvoted. When the two best codewords cost nearly the same, the text
is marked as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import per_text
from barlake.llm.ngrams import BAG, BUCKETS, Adagrad, Bags, bag, ngram_ids, sample_per_class

SIZES = (2, 3)
EPOCHS = 8
BATCH = 32
GAIN = 20.0

#: Texts of each language to train on, about.
FIT_PER_LANGUAGE = 1000

#: A text is ambiguous if its best language has less than this score.
CLEAR = 0.75

#: Language of texts that are null or have no letter.
UNKNOWN = "und"

GUESS = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())])


def codewords(n: int, seed: int = 0) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` languages.

    Up to six languages get every way to split them in two. More get 8 bits for each
    doubling of their number, from the best of many random draws.
    """
    if n <= 6:
        splits = np.arange(max(1, 2 ** (n - 1) - 1))
        return np.where(np.concatenate([np.ones((1, len(splits)), int), splits >> np.arange(n - 1)[:, None] & 1]), 1, -1)
    random, length = np.random.default_rng(seed), 8 * int(np.ceil(np.log2(n)))
    draws = (random.choice([-1, 1], (n, length)) for _ in range(200))
    return max(draws, key=lambda code: -(code @ code.T - length * np.eye(n)).max())


@dataclass
class LanguageModel:
    """Weights per n-gram and bit; bits are ``mean of weights + bias``."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def chances(self, bits: np.ndarray) -> np.ndarray:
        """Share of each language, from the weighted logistic loss of the bits."""
        losses = (self.trust * np.logaddexp(0, -self.code * bits)).sum(1)
        chances = np.exp(losses.min() - losses)
        return chances / chances.sum()

    def guess(self, text: str | None) -> dict:
        """Language, score (0 to 1) and whether another language is nearly as likely."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return {"lang": UNKNOWN, "score": 0.0, "ambiguous": False}
        ids = ngram_ids(text, SIZES)
        bits = self.bias + (np.bincount(ids, minlength=BUCKETS) @ self.weights / len(ids) if len(ids) > BUCKETS
                            else self.weights[ids].mean(0) if len(ids) else 0)
        chances = self.chances(bits)
        best = int(chances.argmax())
        return {"lang": self.languages[best], "score": float(chances[best]), "ambiguous": bool(chances[best] < CLEAR)}


def fit(bags: Bags, langs: np.ndarray, seed: int = 0) -> LanguageModel:
    """Train one logistic classifier for each bit of the codewords."""
    languages, which = np.unique(langs, return_inverse=True)
    code = codewords(len(languages), seed)
    random = np.random.default_rng(seed)
    weights = Adagrad(np.zeros((BUCKETS, code.shape[1])), 0.5)
    bias = Adagrad(np.zeros(code.shape[1]), 0.1)
    for _ in range(EPOCHS):
        order = random.permutation(len(bags))
        for rows in np.array_split(order, max(1, len(order) // BATCH)):
            batch, signs = bags.take(rows), code[which[rows]]
            bits = GAIN * batch.means(weights.value) + bias.value
            slopes = -signs / (1 + np.exp(np.clip(signs * bits, -50, 50))) / len(rows)
            bias.step(slopes.sum(0))
            weights.step(GAIN * batch.spread(slopes))
    right = code[which] * (GAIN * bags.means(weights.value) + bias.value) > 0
    # a classifier no better than chance has no say
    trust = np.clip(2 * right.mean(0) - 1, 1e-3, None)
    return LanguageModel([str(x) for x in languages], code, (GAIN * weights.value).astype(np.float32), bias.value, trust)


def train_language(docs: DataFrame, per_language: int = FIT_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``docs (doc_id, text, lang)``, using about as many texts of each language.

    Rows without a language and texts without letters are ignored.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    table = (sample_per_class(known, "lang", "doc_id", per_language)
             .select("lang", per_text("text", lambda t: bag(t, SIZES), BAG, once=True).alias("bag")).where(F.size("bag.ids") > 0).toArrow())
    if not len(table):
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), np.zeros(0))
    return fit(Bags.of(table["bag"]), table["lang"].to_numpy(zero_copy_only=False).astype(str))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang, score, ambiguous)`` for each document (columns ``doc_id, text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", per_text("text", lambda t: shared.value.guess(t), GUESS).alias("guess")).select("doc_id", "guess.*")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every row of ``documents``, by a model that never saw a held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language(docs.where(~held_out))
    return (identify_language(docs, model)
            .select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "ambiguous"))
