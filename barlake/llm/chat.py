"""Format conversations as training text with a loss mask over the assistant's words.

A conversation is rendered as a whole and encoded once. The bytes that each token
covers are then intersected with the bytes of the assistant's texts, by binary search,
so the mask fits the tokens that training will see.

    ### user
    How are you?
    </turn>

Control strings inside a text get a backslash, and those that already have some get one
more; removing one restores the text.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.bpe import Encoder, Tokenizer
from barlake.llm.columns import per_text

CONTROL = re.compile(r"\\*(?:### |</turn>)")
ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")
TURN = re.compile(r"### ([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)

#: The role whose texts are learnt.
LEARNT = "assistant"

FORMATTED = pa.struct([
    ("text", pa.string()),
    ("ids", pa.list_(pa.int32())),
    ("mask", pa.list_(pa.bool_())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def escape(text: str) -> str:
    return CONTROL.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text and the byte spans of the texts to learn."""
    parts, spans, at = [], [], 0
    for turn in turns:
        # a role is one line
        role = (turn["role"] or "").replace("\\", "\\\\").replace("\n", "\\n")
        head, body = f"### {role}\n", escape(turn["text"] or "")
        start = at + len(head.encode())
        end = start + len(body.encode())
        if turn["role"] == LEARNT and end > start:
            spans.append((start, end))
        parts += [head, body, "\n</turn>\n"]
        at = end + len("\n</turn>\n")
    return "".join(parts), spans


def read_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    roles = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda r: roles[r[0]], m[1]), unescape(m[2])) for m in TURN.finditer(text)]


def format_turns(turns: list[dict], encoder: Encoder) -> dict:
    """Render, encode and mask a conversation.

    ``mask`` marks the tokens to learn. ``spans`` are the bytes of the text that these tokens and
    the assistant's texts have in common: a token may also cover line ends around a text.
    """
    text, spans = render(turns)
    ids = encoder.encode(text)
    ends = np.cumsum([len(encoder.tokens[i]) for i in ids.tolist()])
    mask, learnt = np.zeros(len(ids), bool), []
    for start, end in spans:
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
        mask[first:last + 1] = True
        begins = int(ends[first - 1]) if first else 0
        learnt.append({"start": max(start, begins), "end": min(end, int(ends[last]))})
    return {"text": text, "ids": ids, "mask": mask, "spans": learnt}


def format_conversations(rows: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """One row per conversation of ``rows (conv_id, turn, role, text)``.

    Returns ``(conv_id, text, ids, mask, spans)``. Rows are ordered by turn, equal turns
    by role and text, so repeated rows stay and the result does not depend on their
    order. Null texts and roles count as empty. A conversation is one training example and
    must fit into memory; it does not matter how many share a text.
    """
    shared = tokenizer.shared
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                 F.coalesce("text", F.lit("")).alias("text"))))
    return (rows.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", per_text("turns", lambda t: format_turns(t, shared.value), FORMATTED).alias("made"))
            .select("conv_id", "made.*"))


DIGEST = pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string())])


def digest(made: dict) -> dict:
    """What a formatted conversation says, read back from its text and spans."""
    turns, data = read_turns(made["text"]), made["text"].encode()
    learnt = "".join(unescape(data[s["start"]:s["end"]].decode()) for s in made["spans"])
    said = "".join(f"{role}\n{text}\n" for role, text in turns)
    return {"n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
            "loss_chars": len(learnt), "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest()}


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format all conversations and report, from the output, their turns and learnt texts."""
    made = format_conversations(rows, Tokenizer(rows.sparkSession))
    return (made.select("conv_id", per_text(F.struct("text", "spans"), digest, DIGEST).alias("read"),
                        F.char_length("text").cast("long").alias("formatted_chars"))
            .select("conv_id", "read.*", "formatted_chars"))
