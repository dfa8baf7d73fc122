"""Formats conversations by a chat template and reads formatted conversations back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from papergraph.llm.chat_template import Output, compile_template, unescape

TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | escape }}<|im_sep|>"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>{% endfor %}"
)
TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)

#: A conversation longer than this many characters comes in several parts, each of whole turns.
PART_CHARS = 1 << 20

ID_TYPES = {"bigint": pa.int64(), "int": pa.int32()}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def format_conversations(turns: DataFrame, template: str = TEMPLATE, part_chars: int = PART_CHARS) -> DataFrame:
    """Renders each conversation's rows, in order of turn, with the template.

    Returns ``conv_id``, ``part``, ``text`` and ``generated``, the spans of ``text`` (code points,
    end exclusive) that a model learns to write. Rows of equal turn go by role and text; null turns
    come first; a null role or text is empty; repeated rows are repeated turns; rows of null
    ``conv_id`` are one conversation. Rows stream through a task in order, and the template sees a
    part's turns at a time, so a conversation of any length takes bounded memory.
    """
    conv_type = dict(turns.dtypes)["conv_id"]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        show = compile_template(template)
        for conv, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            part, held, size = 0, [], 0
            for row in rows:
                if held and size + len(row["text"] or "") > part_chars:
                    yield piece(show, conv, part, held)
                    part, held, size = part + 1, [], 0
                held.append(row)
                size += len(row["text"] or "")
            yield piece(show, conv, part, held)

    def piece(show, conv, part: int, rows: list[dict]) -> pa.RecordBatch:
        out = Output()
        show(rows, out)
        spans = [{"start": a, "end": b} for a, b in out.spans]
        return pa.RecordBatch.from_pylist([{"conv_id": conv, "part": part, "text": "".join(out.parts), "generated": spans}], schema)

    ids = ID_TYPES.get(conv_type, pa.string())
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("conv_id", ids), ("part", pa.int32()), ("text", pa.string()), ("generated", pa.list_(span))])
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, f"conv_id {conv_type}, part int, text string, generated array<struct<start: long, end: long>>")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted text says: turns, their digest, and length and digest of the generated text."""
    conv_type = dict(formatted.dtypes)["conv_id"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, parts in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            turns, loss, n, loss_chars, chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for part in parts:
                chars += len(part["text"])
                for role, text in TURN.findall(part["text"]):
                    n += 1
                    turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                for span in part["generated"]:
                    learnt = unescape(part["text"][span["start"] : span["end"]])
                    loss_chars += len(learnt)
                    loss.update(learnt.encode())
            row = [conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, schema.types, strict=True)], schema=schema)

    fields = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
    schema = pa.schema([("conv_id", ID_TYPES.get(conv_type, pa.string())), *fields])
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(
        read, f"conv_id {conv_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reports what can be read back from the result."""
    return read_back(format_conversations(turns))
