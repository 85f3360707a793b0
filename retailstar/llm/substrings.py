"""Removal of passages that an earlier text already has.

Every window of 13 consecutive words gets a Rabin-Karp hash. Windows are dealt out by hash, so
all occurrences of one meet in one task, which finds the smallest text id each window starts in
and reports the window for every later text. Reported windows that overlap or touch merge into
maximal intervals of words to remove.

Within a batch of texts only the first text with a window has to be compared with the rest of the
corpus: later ones are known to repeat it. A passage that stands in a third of all texts thus
reaches the task for its hash once per batch, not once per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import slices
from retailstar.llm.components import stored
from retailstar.llm.membership import bit_table, is_set, place
from retailstar.llm.words import WordHashes, rolling_hashes, split_words

WINDOW_WORDS = 13
#: Windows that one task compares, on average, and that one map step holds at a time.
TASK_WINDOWS = 2_000_000


def _packed(ids: np.ndarray, hashes: np.ndarray, groups: np.ndarray, name: str) -> pa.RecordBatch:
    """One row per group of windows: its number, the texts' ids, how many windows each has there, and
    the hashes. Windows must come in the order of their texts."""
    order = np.argsort(groups, kind="stable")
    ids, hashes, groups = ids[order], hashes[order], groups[order]
    new_group = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
    new_text = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]) | (ids[1:] != ids[:-1])]))
    counts = np.diff(np.append(new_text, len(ids))).astype(np.int32)
    first_text = np.searchsorted(new_text, new_group)

    def rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
        ends = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])

    return pa.record_batch(
        [pa.array(groups[new_group].astype(np.int64)), rows(ids[new_text], first_text), rows(counts, first_text), rows(hashes, new_group)],
        [name, "ids", "counts", "hashes"],
    )


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Text id and hash of every window in packed rows."""
    ids, counts, hashes = (
        np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("ids", np.int64), ("counts", np.int32), ("hashes", np.uint64))
    )
    return np.repeat(ids, counts), hashes


def _first_texts(ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For every window the smallest id among those with the same hash; ``ids`` must ascend."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]]))
    first = np.empty(len(ids), np.int64)
    first[order] = np.repeat(ids[order[starts]], np.diff(np.append(starts, len(same))))
    return first


_PACKED = "ids binary, counts binary, hashes binary"


def _window_rows(docs: DataFrame, width: int, tasks: int) -> DataFrame:
    """Hashes of all windows, packed by the task that compares them. Windows known to repeat an earlier
    text have a negative task: -1 minus the block of texts that they belong to."""

    def rows(held: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        held.sort(key=lambda x: x[0])
        hashes = np.concatenate([h for _, h in held])
        ids = np.repeat([i for i, _ in held], [len(h) for _, h in held])
        task = (hashes >> np.uint64(24)).astype(np.int64) % tasks
        return _packed(ids, hashes, np.where(_first_texts(ids, hashes) < ids, -1 - ids % tasks, task), "task")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, count = WordHashes(), [], 0
        for batch in slices(batches):
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = rolling_hashes(known.of(split_words(text)), width)
                if len(found) and i is not None:
                    held.append((i, found))
                    count += len(found)
                if count >= TASK_WINDOWS:
                    yield rows(held)
                    held, count = [], 0
        if held:
            yield rows(held)

    return docs.mapInArrow(windows, f"task long, {_PACKED}")


def _repeated_windows(rows: DataFrame, tasks: int) -> DataFrame:
    """Windows that an earlier text has, by text: (id, repeats). Tasks report them packed by block of
    texts, and each block then gives every text its own."""

    def compare(table: pa.Table) -> pa.Table:
        ids, hashes = _unpacked(table)
        order = np.argsort(ids, kind="stable")
        ids, hashes = ids[order], hashes[order]
        if table["task"][0].as_py() >= 0:
            repeats = _first_texts(ids, hashes) < ids
            ids, hashes = ids[repeats], hashes[repeats]
        return pa.Table.from_batches([_packed(ids, hashes, ids % tasks, "block")] if len(ids) else [], block_schema)

    def gather(table: pa.Table) -> pa.Table:
        ids, hashes = _unpacked(table)
        order = np.argsort(ids, kind="stable")
        packed = _packed(ids[order], hashes[order], ids[order], "id")
        return pa.table({"id": packed.column("id"), "repeats": packed.column("hashes")})

    block_schema = pa.schema([("block", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary()), ("hashes", pa.binary())])
    found = rows.groupBy("task").applyInArrow(compare, f"block long, {_PACKED}")
    return found.groupBy("block").applyInArrow(gather, "id long, repeats binary")


def covered_words(n_words: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0


def _kept_texts(docs: DataFrame, width: int) -> DataFrame:
    """Rows (id, text, repeats) to (id, n_words, spans, kept_text)."""
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches):
            counts, spans, kept = [], [], []
            for text, repeats in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = split_words(text)
                cut = []
                if repeats:
                    hashes = rolling_hashes(known.of(words), width)
                    starts = np.flatnonzero(np.isin(hashes, np.frombuffer(repeats, np.uint64)))
                    gone = covered_words(len(words), starts, width)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                    cut = [{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()]
                counts.append(len(words))
                spans.append(cut)
                at = [0, *(x for c in cut for x in (c["start"], c["stop"])), len(words)]
                kept.append(b" ".join(w for a, b in zip(at[::2], at[1::2], strict=True) for w in words[a:b]).decode())
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.string())],
                ["id", "n_words", "removed", "kept_text"],
            )

    return docs.mapInArrow(keep, "id long, n_words long, removed array<struct<start:long,stop:long>>, kept_text string")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = WINDOW_WORDS
) -> DataFrame:
    """Texts without the words of any ``width``-word window that starts in a text with a smaller id.

    Windows are judged on the input, not on what is left of it, and a text never counts as its own
    earlier text. Returns one row per input row: ``id``, ``n_words``, ``removed`` (maximal
    intervals of word positions, end exclusive) and ``kept_text`` (the other words joined by one
    space). Null, empty and blank texts have no words and an empty ``kept_text``; texts shorter
    than a window and rows without an id lose nothing. Rows that share an id count as one text.
    Other columns of ``docs`` are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # A word takes two bytes at least, with the space after it.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, -(-size // (4 * TASK_WINDOWS)))
    repeats = stored(_repeated_windows(_window_rows(texts, width, tasks), tasks), "repeats")
    table = docs.sparkSession.sparkContext.broadcast(bit_table(repeats))

    def with_repeats(wanted: bool):
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = is_set(table.value, batch.column("place").to_numpy())
                yield batch.filter(pa.array(found == wanted)).select(["id", "text"])

        return texts.withColumn("place", place("id")).mapInArrow(choose, "id long, text string")

    # Texts that surely have no repeats need not be shuffled to meet them.
    alone = with_repeats(False).withColumn("repeats", F.lit(None).cast("binary"))
    joined = with_repeats(True).join(repeats, "id", "left").select("id", "text", "repeats")
    return _kept_texts(alone.unionAll(joined), width)
