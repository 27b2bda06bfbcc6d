"""From raw documents to token ids for training.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with
the columns of the table ``documents``; the last returns token ids. Stages are written
as Parquet and read again, so a lost executor repeats one stage at most. Every row is
judged on its own, also if it shares its id with others or has none.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.bpe import Tokenizer
from barlake.llm.decontamination import find_benchmark_items
from barlake.llm.quality import judge_quality
from barlake.llm.secrets import redact_secrets
from barlake.llm.simhash import near_duplicates
from barlake.session import materialize

#: Longer lists of files, above some 15 MB, are joined by shuffling instead of being sent to all executors.
BROADCAST_FILES = 100_000


def keyed(docs: DataFrame) -> DataFrame:
    """Documents as ``(row, doc)``: a unique number, made of the number of the row's file and its place there, and its columns.

    Both are the same whenever the files are read. Documents from elsewhere are written first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs)
    files = sorted(r.file for r in docs.select(F.col("_metadata.file_path").alias("file")).distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string")
    placed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
                         F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    numbers = F.broadcast(numbers) if len(files) <= BROADCAST_FILES else numbers
    return placed.join(numbers, "file").select((F.shiftleft("number", 40) + F.col("place")).alias("row"), "doc")


def by_row(keyed_docs: DataFrame) -> DataFrame:
    """Keyed documents whose id is their key, so that operators tell apart rows that share an id or have none."""
    return keyed_docs.select(F.col("row").alias("doc_id"), "doc.text", "doc.lang", "doc.source")


def without(keyed_docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose key is not among the ids of the dropped ones."""
    return keyed_docs.join(dropped.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = keyed(docs)
    return without(docs, judge_quality(by_row(docs)).where("not kept"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    docs = keyed(docs)
    groups = near_duplicates(by_row(docs)).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = docs.select("row", "doc.doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first"))
    return docs.join(kept.select("first.row"), "row", "left_semi").select("doc.*")


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    docs = keyed(docs)
    return without(docs, find_benchmark_items(by_row(docs), spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def no_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return docs.withColumn("text", redact_secrets("text")).withColumn("n_chars", F.char_length("text").cast("long"))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with its language and source, and whether they decode to exactly its text."""
    made = docs.select("doc_id", "lang", "source", "text", Tokenizer(spark).round_trip("text").alias("made"))
    intact = F.col("made.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return made.select("doc_id", "lang", "source", "made.ids", F.size("made.ids").alias("n_tokens"), intact.alias("intact"))


STAGES = [
    ("quality rules", good_quality),
    ("SimHash near-dedup", distinct_texts),
    ("benchmark decontamination", unseen_benchmarks),
    ("secret redaction", no_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
