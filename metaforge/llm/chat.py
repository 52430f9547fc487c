"""Format conversations for training, and prove that the format can be read back.

Each turn is rendered as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``. A deterministic parser reads the result again, and accepts no
control string inside a turn. Texts that hold one are escaped, which puts a
backslash into every ``<|``, until the parser recovers the source.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.llm.arrow import add_columns

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)\n(.*?)" + re.escape(END) + "\n", re.S)
#: Control strings of this and other formats, which a tokenizer may read as special tokens.
CONTROL = re.compile(r"<\|\w+\|>")
#: ``<``, any number of backslashes, ``|``: escaping adds a backslash, reading takes one away.
ESCAPED, ESCAPABLE = re.compile(r"<\\(\\*)\|"), re.compile(r"<(\\*)\|")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return ESCAPABLE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line: its line breaks and backslashes are written with a backslash."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def parse(rendered: str) -> tuple[list[Turn], list[tuple[int, int]]] | None:
    """The turns of a rendered conversation and where each raw text lies; None if it is no such text."""
    turns, spans, at = [], [], 0
    while at < len(rendered):
        turn = TURN.match(rendered, at)
        if not turn or CONTROL.search(turn[1]) or CONTROL.search(turn[2]):
            return None
        turns.append((unescape_role(turn[1]), unescape(turn[2])))
        spans.append(turn.span(2))
        at = turn.end()
    return turns, spans


def render(turns: list[Turn]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the span of each text, once a parse gives the same turns back."""
    written = []
    for role, text in turns:
        for own in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
            one = f"{START}{own[0]}\n{own[1]}{END}\n"
            read = parse(one)
            if read and read[0] == [(role, text)]:
                break
        else:
            raise ValueError(f"a turn can't be written so that it reads back: {role!r}")
        written.append(one)
    whole = "".join(written)
    turns_read, spans = parse(whole) or ([], [])
    if turns_read != turns:
        raise ValueError("the conversation doesn't read back")
    return whole, spans


def format_conversations(rows: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each ``conv_id`` of ``rows`` (conv_id, turn, role, text), with its formatted text.

    Returns conv_id, ``formatted``, ``turns`` (role and text as parsed back
    from it) and ``loss_spans`` (start and end, in code points of
    ``formatted``, of each text that training learns: those of
    ``learned_role``). Turns go by ``turn``, ties and repeated rows by role and
    text, a null turn first. Null roles and texts are empty ones; rows with a
    null conv_id form one conversation. Other columns of ``rows`` are left out.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def start():
        def compute(said: pa.Array) -> list[pa.Array]:
            formatted, turns, loss = [], [], []
            for conversation in said.to_pylist():
                text, spans = render([(t["role"], t["text"]) for t in conversation])
                read, _ = parse(text)
                formatted.append(text)
                turns.append([{"role": r, "text": t} for r, t in read])
                loss.append([{"start": a, "end": b} for (r, _), (a, b) in zip(read, spans) if r == learned_role])
            two = pa.struct([("role", pa.string()), ("text", pa.string())])
            span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            return [pa.array(formatted, pa.string()), pa.array(turns, pa.list_(two)), pa.array(loss, pa.list_(span))]

        return compute

    fields = T.StructType.fromDDL(
        "formatted string, turns array<struct<role string, text string>>, loss_spans array<struct<start int, end int>>")
    return add_columns(conversations, "said", fields.fields, start, keep=["conv_id"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and hashes of the turns and of the learned text of formatted conversations."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    raw = F.transform("loss_spans", lambda s: F.substring("formatted", s["start"] + 1, s["end"] - s["start"]))
    learned = F.array_join(F.transform(raw, lambda t: F.regexp_replace(t, r"<\\(\\*)\|", r"<$1|")), "")
    return formatted.withColumn("learned", learned).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
