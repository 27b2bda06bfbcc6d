"""Quality rules whose cutoffs follow the data.

Every document gets a few measures (size, symbols, repetition, case). Their usual range is learned per language and source from
mergeable quantile sketches, and a document far outside the range of its own group is
rejected. Two fixed rules hold for every group: at least 50 words, and at most half of
them inside repeated three-word windows.

Null and empty texts have no words and are rejected. Null languages and sources form
groups of their own.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import per_text
from barlake.session import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measures with an upper limit, and how far it lies above the group's high quantile at
#: least. This matters where most documents are alike, such as copies of one text or texts
#: without any symbol: their spread alone would reject good documents.
MARGINS = {"symbols_per_word": 0.05, "capitals_per_char": 0.03, "dup_lines_per_line": 0.35, "chars_per_word": 1.0}

#: The high quantile; up to a fifth of a group can be junk without raising its limits to that of junk.
HIGH = 0.8

#: The limit lies at least this many times the distance from the median above the high quantile.
REACH = 8.0

#: The limits of a language count as much as those of a group with this many documents of its own.
LANGUAGE_WEIGHT = 200

COUNTS = pa.struct([(name, pa.int64()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")])

SYMBOL = re.compile(r"[#*$%&|<>]+")
SPACE = b" \t\n\r\x0b\f"


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def measures(text: str | None) -> dict[str, int]:
    """Counts of one text; a null text counts as an empty one. Words are runs of characters other than ASCII white space."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip(SPACE)]
    return {
        "n_words": len(words),
        "word_chars": len(text or "") - sum(data.count(c) for c in SPACE),
        "n_symbols": sum(map(len, SYMBOL.findall(text or ""))),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
        "n_lines": len(lines),
        "n_capitals": len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    }


def ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def limits(measured: DataFrame) -> DataFrame:
    """Upper limit of each measure per (lang, source), from mergeable KLL sketches.

    One sketch per group and measure is built where the rows are and merged across
    tasks, so a group's size does not matter. The sketches of a language's sources are merged again
    into that of the language. Each limit lies between the group's own and the language's, closer to its own
    the more documents the group has, so no single document decides which of them counts.
    """
    def sketched(by: list[str], build) -> DataFrame:
        return measured.groupBy(*by).agg(F.count("*").alias("n"), *[build(m).alias(m) for m in MARGINS])

    groups = sketched(["lang", "source"], F.kll_sketch_agg_double)
    langs = groups.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MARGINS])

    def limit(m: str, sketch: str) -> Column:
        middle, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, HIGH))
        return high + F.greatest(F.lit(MARGINS[m]), REACH * (high - middle))

    own = F.col("n") / (F.col("n") + LANGUAGE_WEIGHT)
    blended = [(own * limit(m, m) + (1 - own) * limit(m, f"lang_{m}")).alias(f"max_{m}") for m in MARGINS]
    return (groups.join(langs, F.col("lang").eqNullSafe(F.col("of_lang")))
            .select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *blended))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document (columns ``doc_id, text, lang, source``).

    ``base_failed`` marks documents that break a fixed rule, ``kept`` those that pass
    the fixed rules and the limits of their group; a single repeated line is within any limit. The measures are written once to
    the shared work folder; sketches and verdicts both read them, and texts never shuffle.
    """
    counted = docs.select("doc_id", "lang", "source", per_text("text", measures, COUNTS).alias("m")).select("doc_id", "lang", "source", "m.*")
    measured = materialize(counted.select(
        "*",
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_capitals", "word_chars").alias("capitals_per_char"),
        ratio("n_dup_lines", "n_lines").alias("dup_lines_per_line"),
        ratio("word_chars", "n_words").alias("chars_per_word")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = limits(measured.where(~failed))
    within = F.lit(True)
    for m in MARGINS:
        within &= F.coalesce(F.col(m) <= F.col(f"max_{m}"), F.lit(True)) | (F.lit(m == "dup_lines_per_line") & (F.col("n_dup_lines") <= 1))
    return (measured.join(usual, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), (~failed & within).alias("kept"), "lang", "source", *MARGINS))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every row of ``documents``."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
