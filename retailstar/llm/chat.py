"""Formatting of conversations into token ids with a loss mask, and reading them back.

A turn reads ``### role: text``, a line feed, ``</turn>`` and a line feed. The marks are not encoded
as text: each is one reserved id above the vocabulary, spliced between the separately encoded role and
text. No text can therefore forge a mark in the ids. So that none can do so in the formatted text
either, marks that occur inside a role or text are escaped with a backslash, reversibly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices
from retailstar.llm.bpe import ByteBpe, decode_bytes, encoder, token_bytes

#: Marks in the order of their reserved ids: before the role, before the text, after the text.
MARKS = ("### ", ": ", "\n</turn>\n")
_CONTROL = re.compile(r"(\\*)(#{3,}|</turn>)")
_ESCAPED = re.compile(r"\\(\\*)(#{3,}|</turn>)")
_TURN_SCHEMA = "conv long, turn long, role string, text string, ids array<int>, mask_from int, mask_to int"


def escape(text: str) -> str:
    """Put one more backslash before every control string."""
    return _CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2", text)


def _encoded_turns(turns: DataFrame, bpe: ByteBpe, trained_role: str) -> DataFrame:
    """Ids of every turn with its marks, and the part of them that is trained on."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, first = encoder(bpe), len(token_bytes(bpe))
        for batch in slices(batches):
            ids, starts, ends = [], [], []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                head, body = work.ids(escape(role)), work.ids(escape(text))
                ids.append(np.concatenate([[first], head, [first + 1], body, [first + 2]]).astype(np.int32))
                starts.append(len(head) + 2)
                ends.append(len(head) + 2 + (len(body) if role == trained_role else 0))
            yield pa.record_batch(
                [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                [*batch.schema.names, "ids", "mask_from", "mask_to"],
            )

    return map_batches(turns, encoded, _TURN_SCHEMA)


def format_conversations(
    turns: DataFrame,
    bpe: ByteBpe,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``conv``, ``n_turns``, ``ids``, ``loss_mask`` and ``formatted``.

    ``loss_mask`` is 1 on the tokens of the texts of ``trained_role`` and 0 on all others, marks
    included. Turns follow each other by number, null first; turns with the same number by role and
    text, and repeated rows stay. A null role or text counts as empty. Rows without a conversation id
    form one conversation. Other columns are ignored, whatever their names.

    Turns are encoded where they are read; only then are the turns of a conversation brought together.
    """
    rows = turns.select(
        F.col(conversation_column).cast("long").alias("conv"),
        F.col(turn_column).cast("long").alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    grouped = (
        _encoded_turns(rows, bpe, trained_role)
        .groupBy("conv")
        .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "ids", "mask_from", "mask_to"))).alias("turns"))
    )

    def assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, masks, texts = [], [], []
            for conversation in batch.column("turns").to_pylist():
                lengths = [len(t["ids"]) for t in conversation]
                starts = np.concatenate([[0], np.cumsum(lengths)])
                change = np.zeros(starts[-1] + 1, np.int8)
                np.add.at(change, starts[:-1] + [t["mask_from"] for t in conversation], 1)
                np.add.at(change, starts[:-1] + [t["mask_to"] for t in conversation], -1)
                ids.append([i for t in conversation for i in t["ids"]])
                masks.append(np.cumsum(change[:-1], dtype=np.int8))
                texts.append("".join(MARKS[0] + escape(t["role"]) + MARKS[1] + escape(t["text"]) + MARKS[2] for t in conversation))
            yield pa.record_batch(
                [
                    batch.column("conv"),
                    pa.array([len(c) for c in batch.column("turns")], pa.int64()),
                    pa.array(ids, pa.list_(pa.int32())),
                    pa.array(masks, pa.list_(pa.int8())),
                    pa.array(texts, pa.string()),
                ],
                ["conv", "n_turns", "ids", "loss_mask", "formatted"],
            )

    return map_batches(grouped, assembled, "conv long, n_turns long, ids array<int>, loss_mask array<tinyint>, formatted string")


def read_back(formatted: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Turns and trained texts from the ids of formatted conversations.

    Adds ``turns`` (array of role and text) and ``trained`` (array of the texts under the loss mask,
    in order; an empty text has no token and is absent).
    """
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(bpe)
        first = len(table)

        def text_of(ids: np.ndarray) -> str:
            return unescape(decode_bytes(ids.tolist(), table).decode("utf-8", "replace"))

        for batch in slices(batches):
            turns, trained = [], []
            for ids, mask in zip(batch.column("ids"), batch.column("loss_mask"), strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy()
                marks = np.flatnonzero(ids >= first).reshape(-1, 3)
                turns.append([{"role": text_of(ids[a + 1 : b]), "text": text_of(ids[b + 1 : c])} for a, b, c in marks])
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]))).reshape(-1, 2)
                trained.append([text_of(ids[a:b]) for a, b in edges])
            yield pa.record_batch(
                [*batch.columns, pa.array(turns, turn_type), pa.array(trained, pa.list_(pa.string()))],
                [*batch.schema.names, "turns", "trained"],
            )

    return map_batches(
        formatted,
        read,
        "conv long, n_turns long, ids array<int>, loss_mask array<tinyint>, formatted string,"
        " turns array<struct<role:string,text:string>>, trained array<string>",
    )
