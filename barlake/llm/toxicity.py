"""Score texts for toxicity with subword embeddings.

A text is the mean of the embeddings of its character n-grams, frequent ones counting
less, and a linear softmax on that mean gives the two classes. Embeddings and softmax are trained together, in numpy,
on a bounded sample of labelled texts. A misspelt insult shares most n-grams with the
correct one, and so its score. Once trained, the two linear steps are one number per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import per_text
from barlake.llm.ngrams import BAG, BUCKETS, Adagrad, Bags, bag, ngram_ids, sample_per_class

SIZES = (3, 4, 5, 6)
DIMENSIONS = 4
EPOCHS = 12
BATCH = 32
RATE = 0.05

#: Small samples are gone through more often, until there were this many steps.
MIN_STEPS = 800
DECAY = 3e-4

#: An n-gram that makes up the share p of all text counts COMMON / (COMMON + p).
COMMON = 1e-4

#: N-grams in fewer training texts than this have no say.
MIN_TEXTS = 3

#: Labelled texts of each class to train on, about.
FIT_PER_CLASS = 2500

#: Means of many n-grams are small; they are scaled by this before the softmax.
GAIN = 300.0


@dataclass
class ToxicityModel:
    """Log odds of the toxic class: the mean of ``weights`` over the n-grams, plus ``bias``."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability (0 to 1) that the text is toxic; without letters that of an average text."""
        ids = ngram_ids(text, SIZES)
        odds = self.bias + (float(self.weights[ids].mean()) if len(ids) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(odds, -50, 50))))


def fit(bags: Bags, toxic: np.ndarray, importance: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train embeddings and softmax. ``importance`` weighs each text in the loss."""
    random = np.random.default_rng(seed)
    share = np.bincount(bags.ids, bags.shares, BUCKETS) / len(bags)
    weight = np.where(np.bincount(bags.ids, minlength=BUCKETS) >= MIN_TEXTS, COMMON / (COMMON + share), 0).astype(np.float32)
    bags = Bags(bags.ids, bags.shares * weight[bags.ids], bags.starts)
    embeddings = Adagrad(random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), RATE)
    softmax = Adagrad(random.normal(0, 0.1, (DIMENSIONS, 2)), RATE)
    bias = Adagrad(np.zeros(2), RATE)
    batches = max(1, len(bags) // BATCH)
    for _ in range(max(EPOCHS, -(-MIN_STEPS // batches))):
        for rows in np.array_split(random.permutation(len(bags)), batches):
            batch = bags.take(rows)
            means = GAIN * batch.means(embeddings.value)
            logits = means @ softmax.value + bias.value
            odds = np.exp(logits - logits.max(1, keepdims=True))
            slopes = odds / odds.sum(1, keepdims=True)
            slopes[np.arange(len(rows)), toxic[rows]] -= 1
            slopes *= importance[rows, None] / len(rows)
            back = GAIN * slopes @ softmax.value.T
            softmax.step(means.T @ slopes + DECAY * softmax.value)
            bias.step(slopes.sum(0))
            embeddings.step(batch.spread(back) + DECAY * embeddings.value)
    side = softmax.value[:, 1] - softmax.value[:, 0]
    return ToxicityModel((GAIN * weight * (embeddings.value @ side)).astype(np.float32), float(bias.value[1] - bias.value[0]))


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = FIT_PER_CLASS) -> ToxicityModel:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    A bounded number of ids is sampled for each class before any text is read, and
    what reaches the driver are hashed bags. Null labels and texts without letters are ignored; a
    document labelled both ways counts as toxic. Without both classes every score is 0.
    """
    labels = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in labels.groupBy("toxic").count().collect()}
    chosen = F.broadcast(sample_per_class(labels, "toxic", "doc_id", per_class))
    table = (docs.select("doc_id", "text").join(chosen, "doc_id")
             .select("toxic", per_text("text", lambda t: bag(t, SIZES), BAG, once=True).alias("bag")).where(F.size("bag.ids") > 0).toArrow())
    toxic = table["toxic"].to_numpy()
    if len(set(toxic)) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -50.0)
    # the sample holds more toxic texts than the corpus; the loss weighs them back
    times = np.array([counts[k] / (toxic == k).sum() for k in (0, 1)])[toxic]
    return fit(Bags.of(table["bag"]), toxic, times / times.mean())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score)`` for each document (columns ``doc_id, text``)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", per_text("text", lambda t: shared.value.score(t), pa.float64()).alias("score"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of ``documents`` with a model that never saw a held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_toxicity(docs, labels.where(~held_out))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
