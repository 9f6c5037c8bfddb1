"""Conversations as training text, with the parts that a model learns to write.

Turns of one conversation are brought together in order and streamed through a
compiled template, so a task holds one turn at a time however long the
conversation is.  The text comes out in parts of bounded size.

Control strings look like ``<|name|>``.  Inside a message every ``<|`` gets a
backslash after its first character, and one that has backslashes there already
gets one more, so no message can forge a marker and every text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.chat_template import Template

TURNS = ("{% for m in messages %}<|im_start|>{{ m.role | line }}\n"
         "{% if m.role == 'assistant' %}{% generation %}{{ m.content | text }}{% endgeneration %}"
         "{% else %}{{ m.content | text }}{% endif %}<|im_end|>\n{% endfor %}")
PART_CHARS = 1 << 16
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PARTS = "conv_id long, part int, text string, learnt array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_line(text: str) -> str:
    """For text that must stay on one line, such as a role."""
    return escape(text).replace("\\", "\\\\").replace("\n", "\\n")


def unescape_line(text: str) -> str:
    return unescape(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text))


FILTERS = {"text": escape, "line": escape_line}


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, dict[str, str]]]:
    for batch in batches:
        for first in range(0, len(batch), 256):
            for row in batch.slice(first, 256).to_pylist():
                yield row["conv_id"], {"role": row["role"] or "", "content": row["text"] or ""}


def format_conversations(turns: DataFrame, template: str = TURNS) -> DataFrame:
    """``conv_id, part, text, learnt``: each conversation's text in consecutive parts.

    ``learnt`` has the stretches of the part that a model learns to write, in
    characters.  Turns go by ``turn``, ties by role and text.  Null roles and
    texts are empty; turns without a ``conv_id`` form one conversation, and
    repeated rows are repeated turns.  Other columns are ignored.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = Template(template, FILTERS)
        schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                            ("learnt", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        rows: list[dict] = []
        held = 0
        for conv_id, messages in groupby(_messages(batches), key=lambda m: m[0]):
            part, pieces, learnt, size = 0, [], [], 0
            for text, learn in compiled.render(messages=(message for _, message in messages)):
                if learn:
                    learnt.append({"start": size, "end": size + len(text)})
                pieces.append(text)
                size += len(text)
                if size >= PART_CHARS:
                    rows.append({"conv_id": conv_id, "part": part, "text": "".join(pieces), "learnt": learnt})
                    part, pieces, learnt, held, size = part + 1, [], [], held + size, 0
                    if held >= 16 * PART_CHARS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if pieces or not part:
                rows.append({"conv_id": conv_id, "part": part, "text": "".join(pieces), "learnt": learnt})
                held += size
            if held >= 16 * PART_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)
    ordered = (turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").alias("turn"), F.col("role").cast("string").alias("role"),
                            F.col("text").cast("string").alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.mapInArrow(render, PARTS)


class _Reader:
    """Digests of one conversation, read back from its formatted parts."""

    def __init__(self) -> None:
        self.turns = self.loss = self.size = 0
        self._turn_hash, self._loss_hash, self._rest = hashlib.sha256(), hashlib.sha256(), ""

    def read(self, text: str, learnt: list[dict]) -> None:
        self.size += len(text)
        for span in learnt:
            written = unescape(text[span["start"]:span["end"]])
            self.loss += len(written)
            self._loss_hash.update(written.encode())
        rest, end = self._rest + text, 0
        for turn in _TURN.finditer(rest):
            self.turns += 1
            self._turn_hash.update(f"{unescape_line(turn[1])}\n{unescape(turn[2])}\n".encode())
            end = turn.end()
        self._rest = rest[end:]

    def result(self, conv_id: int | None) -> dict:
        if self._rest:
            raise ValueError(f"conversation {conv_id} does not end with a whole turn")
        return {"conv_id": conv_id, "n_turns": self.turns, "turns_sha256": self._turn_hash.hexdigest(), "loss_chars": self.loss,
                "loss_sha256": self._loss_hash.hexdigest(), "formatted_chars": self.size}


def conversation_digests(parts: DataFrame) -> DataFrame:
    """One row per conversation, recovered from the output of ``format_conversations`` as it streams by."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                            ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        rows = (row for batch in batches for row in batch.to_pylist())
        done = []
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            reader = _Reader()
            for row in own:
                reader.read(row["text"], row["learnt"])
            done.append(reader.result(conv_id))
            if len(done) >= 4096:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        yield pa.RecordBatch.from_pylist(done, schema)
    return parts.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
