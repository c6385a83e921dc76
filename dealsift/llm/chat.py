"""Conversations as training text with marks on what a model learns to write.

A compiled template renders each conversation. Control strings inside roles and
texts are escaped, so no message can end a turn or start another, and the turns
can be read back from the output exactly.

Rows are dealt by conversation and sorted by turn; a task then renders them as
they stream past. Long conversations come out in several parts, so no task ever
holds a whole one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealsift.llm.template import Piece, compile_template

START, END = "<|im_start|>", "<|im_end|>\n"
TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_role }}\n"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
# Characters after which a conversation continues in another part.
PART_CHARS = 1 << 20
_OUTPUT = "conv_id long, part int, text string, loss array<struct<start: int, length: int>>"


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, ...; no control string
    is left, and other text stays as it is."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text) if "<" in text else text


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text) if "<" in text else text


def escape_role(role: str) -> str:
    """As ``escape``; line ends, which end a role, are spelled too."""
    return role.replace("\\", "\\\\").replace("\n", "\\n").replace("|", "\\|")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role, flags=re.DOTALL)


def _parts(pieces: Iterable[Piece]) -> Iterator[tuple[str, list[dict]]]:
    """Pieces joined to long texts, with the places of the marked ones."""
    texts, marks, size = [], [], 0
    for text, marked in pieces:
        if marked and text:
            marks.append({"start": size, "length": len(text)})
        texts.append(text)
        size += len(text)
        if size >= PART_CHARS:
            yield "".join(texts), marks
            texts, marks, size = [], [], 0
    if texts:
        yield "".join(texts), marks


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conversations(conv_id, turn, role, text, ...)`` -> ``conv_id``, ``part``
    (from 0), ``text`` and ``loss``, the places in ``text`` that are learned.

    Rows are ordered by turn, then role and text; nulls come first. Null roles
    and texts are empty, rows without conv_id form one conversation, and repeated
    rows are repeated turns. Other columns are ignored."""
    compile_template(template, {"escape": escape, "escape_role": escape_role})

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = compile_template(template, {"escape": escape, "escape_role": escape_role})
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out, size = [], 0
        for conv_id, turns in groupby(rows, key=lambda row: row[0]):
            messages = ({"role": role or "", "text": text or ""} for _, role, text in turns)
            for part, (text, loss) in enumerate(_parts(run(messages=messages))):
                out.append({"conv_id": conv_id, "part": part, "text": text, "loss": loss})
                size += len(text)
                if size >= PART_CHARS:
                    yield _batch(out)
                    out, size = [], 0
        yield _batch(out)

    return (
        conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text").repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(render, _OUTPUT)
    )


def _batch(rows: list[dict]) -> pa.RecordBatch:
    places = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))
    return pa.RecordBatch.from_pylist(rows, pa.schema(
        [("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("loss", places)]))


def read_turns(texts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Role and text of every turn in formatted text that comes in parts."""
    rest = ""
    for text in texts:
        rest, at = rest + text, 0
        while (end := rest.find(END, at)) >= 0:
            role, _, body = rest[at + len(START):end].partition("\n")
            yield unescape_role(role), unescape(body)
            at = end + len(END)
        rest = rest[at:]


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """One row per conversation of ``format_conversations``, read back from its
    text: number and SHA-256 of the turns (role, line end, text, line end), length
    and SHA-256 of the learned text, and length of the formatted text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        found = []
        for conv_id, parts in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss = hashlib.sha256(), hashlib.sha256()
            sizes = {"loss": 0, "formatted": 0}

            def texts() -> Iterator[str]:
                for part in parts:
                    text = part["text"]
                    for place in part["loss"]:
                        learned = unescape(text[place["start"]:place["start"] + place["length"]])
                        loss.update(learned.encode())
                        sizes["loss"] += len(learned)
                    sizes["formatted"] += len(text)
                    yield text

            n = 0
            for role, text in read_turns(texts()):
                turns.update(f"{role}\n{text}\n".encode())
                n += 1
            found.append((conv_id, n, turns.hexdigest(), sizes["loss"], loss.hexdigest(), sizes["formatted"]))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = zip(*found) if found else [()] * len(names)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
