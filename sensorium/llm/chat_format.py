"""Render chat turns for training so that every turn can be read back exactly.

A turn is ``<s>role``, a line break, its text, ``</s>`` and a line break. A deterministic parser
reads each rendered turn again. If it does not get the source back, the text holds something that
looks like the template; that is escaped with a backslash until the round trip is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorium.llm.batches import parts

CONTROL = re.compile(r"(</?s>)")
#: A control string in a text carries one backslash more than in the source.
PLAIN, ESCAPED = re.compile(r"<(\\*/?s>)"), re.compile(r"<\\(\\*/?s>)")
LOSS_ROLE = "assistant"
RENDERED = pa.struct([("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])


def unescape(text: str) -> str:
    return ESCAPED.sub(r"<\1", text)


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """Roles and texts of rendered turns; None if the string does not follow the template."""
    pieces, turns = CONTROL.split(rendered), []
    if len(pieces) % 4 != 1 or pieces[-1] not in ("\n", "") or pieces[0]:
        return None
    for i in range(0, len(pieces) - 1, 4):
        between, opened, body, closed = pieces[i:i + 4]
        role, line_break, text = body.partition("\n")
        if between != ("\n" if i else "") or (opened, line_break, closed) != ("<s>", "\n", "</s>"):
            return None
        turns.append((re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)))
    return turns


def render(role: str | None, text: str | None) -> tuple[str, int, int]:
    """The rendered turn, and where in it the text lies that a model is trained on."""
    role, text = role or "", text or ""
    head, body = role.replace("\\", "\\\\").replace("\n", "\\n"), text
    while parse(rendered := f"<s>{head}\n{body}</s>\n") != [(role, text)]:
        head, body = PLAIN.sub(r"<\\\1", head), PLAIN.sub(r"<\\\1", body)
    start = len(head) + 4
    return rendered, start, start + (len(body) if role == LOSS_ROLE else 0)


def rendered_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
    names = RENDERED.names
    return pa.array([dict(zip(names, render(r, t), strict=True))
                     for r, t in zip(roles.to_pylist(), texts.to_pylist(), strict=True)], RENDERED)


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, text, loss_start, loss_end`` for every row of ``conv_id, turn, role, text``.

    The texts of a conversation, in order of ``turn``, make up its training string. Training loss
    counts from ``loss_start`` up to ``loss_end``, in characters: the text of assistant turns. Null
    roles and texts are empty. Repeated rows stay; other columns are not read.
    """
    rendered = F.arrow_udf(rendered_turns, "text string, loss_start bigint, loss_end bigint")
    texts = (F.col(c).cast("string") for c in ("role", "text"))
    return conversations.select("conv_id", "turn", rendered(*texts).alias("rendered")).select("conv_id", "turn", "rendered.*")


class Digest:
    """What has been read back of one conversation so far."""

    def __init__(self, conv_id):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, start: int, end: int) -> None:
        for role, source in parse(text):
            self.n_turns += 1
            self.turns.update(f"{role}\n{source}\n".encode())
        trained = unescape(text[start:end])
        self.loss_chars += len(trained)
        self.loss.update(trained.encode())
        self.formatted_chars += len(text)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


def read_back(turns: DataFrame) -> DataFrame:
    """Parse what :func:`format_turns` gives and sum up each conversation.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``. The turns
    of a conversation stream past in order, so one of any length needs little memory. Turns with
    equal numbers are ordered by role and text; rows without a conversation id form one conversation.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: Digest | None = None
        kind = None
        for part in (p for batch in batches for p in parts(batch, "text")):
            kind, done = part.column(0).type, []
            for conv_id, *turn in zip(*(part.column(i).to_pylist() for i in range(4)), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = Digest(conv_id)
                current.add(*turn)
            if done:
                yield as_batch(done, kind)
        if current:
            yield as_batch([current.row()], kind)

    def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, *others = (list(c) for c in zip(*rows, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, others)], names)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "text")
    return ordered.select("conv_id", "text", "loss_start", "loss_end").mapInArrow(
        run, f"conv_id {id_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
             "formatted_chars bigint")
