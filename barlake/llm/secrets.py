"""Find and redact credentials in text.

A keyword automaton (Aho-Corasick) passes over the text once. Only where it finds a
keyword is that keyword's regular expression tried, anchored at the keyword. Tokens
whose format carries a checksum are reported only if the checksum is right. Runs of
hexadecimal digits have no keyword; they are found by their length.

Null and empty texts have no secrets.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.columns import per_text

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

#: Keyword -> (kind, expression anchored at the keyword).
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])")
HEX = re.compile(r"[0-9a-f]{32,}")

KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), ("assign", ASSIGN)),
    "akia": ("access", ACCESS),
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), ("github", GITHUB)),
    "npm_": ("npm", NPM),
}

BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def checksum_holds(body: str) -> bool:
    """Whether the last six characters are the base-62 CRC-32 of those before them."""
    crc, digits = zlib.crc32(body[:-6].encode()), ""
    for _ in range(6):
        crc, digit = divmod(crc, 62)
        digits = BASE62[digit] + digits
    return digits == body[-6:]


VALID = {
    "assign": lambda m: len(m[2]) >= 8,
    "access": lambda m: len(m[0]) >= 16,
    "github": lambda m: checksum_holds(m[1]),
    "npm": lambda m: checksum_holds(m[1]),
}


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for keyword, (kind, pattern) in KEYWORDS.items():
        found.add_word(keyword, (len(keyword), kind, pattern))
    found.make_automaton()
    return found


def secret_spans(text: str | None) -> list[dict]:
    """Spans of all secrets in a text, in code points, ordered by start and kind.

    Within one kind, matches are taken from left to right without overlap; a match
    that fails its check still uses up its characters.
    """
    if not text:
        return []
    # only A-Z change, so positions stay those of the text
    folded = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    spans, used = [], dict.fromkeys(KINDS, 0)
    for end, (length, kind, pattern) in automaton().iter(folded):
        start = end - length + 1
        if start >= used[kind] and (match := pattern.match(text, start)):
            used[kind] = match.end()
            if VALID[kind](match):
                spans.append((start, KINDS.index(kind), match.end()))
    spans += [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(text)]
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]


def redacted(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with every secret replaced by a mark; overlapping secrets get one."""
    if not (spans := secret_spans(text)):
        return text
    parts, at = [], 0
    for span in spans:
        if span["start"] >= at:
            parts += [text[at:span["start"]], mark]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def find_secrets(text: str | Column) -> Column:
    """A text column's secrets: kind, start and end (exclusive) in code points."""
    return per_text(text, secret_spans, SPANS)


def redact_secrets(text: str | Column) -> Column:
    """A text column with its secrets replaced by ``[SECRET]``; null stays null."""
    return per_text(text, redacted, pa.string())


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three common kinds, a digest of their
    spans, and the spans of all kinds. One row for each row of ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", find_secrets("text").alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind.isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
