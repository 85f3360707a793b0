"""Exact deduplication of arriving texts against an index of the texts already held.

The index is a minimal perfect hash over the distinct SHA-256 digests of the held texts, cut
into buckets: each digest has a slot of its own, without gaps, which holds all 32 bytes, the
id of the text that won, and how many copies it has. A lookup computes the slot of an arriving
digest and compares the bytes, so a text that is not held is never taken for one that is.
Texts that are not held form groups of their own.

A bucket takes a fixed number of digests whatever the size of the corpus, so tasks of bounded
memory build and search an index of any size. Digests are grouped before they are looked up:
a text with a million copies is one lookup.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.components import stored
from retailstar.llm.words import mixed

#: Digests in one bucket of the index, on average.
BUCKET_DIGESTS = 100_000
_BITS_PER_DIGEST = 2
_GROUP_SCHEMA = "digest binary, keep_id long, copies long"


def _as_words(digests: pa.ChunkedArray) -> np.ndarray:
    """Digests as rows of four 64-bit numbers."""
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4)


def _positions(digests: np.ndarray, level: int, bits: int) -> np.ndarray:
    return (mixed(digests[:, level % 4] + np.uint64(level)) % np.uint64(bits)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests.

    Each level has two bits for every digest still without a place. A digest that is alone on
    its bit keeps it; the others go on to the next level.
    """
    levels: list[np.ndarray] = []
    while len(digests):
        bits = max(8, _BITS_PER_DIGEST * len(digests))
        at = _positions(digests, len(levels), bits)
        taken = np.bincount(at, minlength=bits) == 1
        levels.append(taken)
        digests = digests[~taken[at]]
    return levels


def slots_of(digests: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Slot of each digest: how many bits are set before its own. -1 if it meets no set bit,
    which only happens to digests outside the index."""
    slots, rest, before = np.full(len(digests), -1), np.arange(len(digests)), 0
    for level, taken in enumerate(levels):
        at = _positions(digests[rest], level, len(taken))
        placed = taken[at]
        slots[rest[placed]] = before + (np.cumsum(taken) - 1)[at[placed]]
        before += int(taken.sum())
        rest = rest[~placed]
    return slots


def build_index(held: DataFrame, buckets: int) -> DataFrame:
    """Index over ``held`` (distinct ``digest``, ``keep_id``, ``copies``), one row per bucket:
    the levels of its hash (bits, packed), and its slots (six 64-bit numbers each)."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        digests = _as_words(table["digest"])
        levels = perfect_hash(digests)
        slots = np.empty((len(digests), 6), np.uint64)
        winners = np.column_stack([table["keep_id"].to_numpy(), table["copies"].to_numpy()])
        slots[slots_of(digests, levels)] = np.hstack([digests, winners.view(np.uint64)])
        return pa.table(
            {
                "bucket": pa.array([key[0].as_py()], pa.int64()),
                "bits": pa.array([[len(x) for x in levels]], pa.list_(pa.int64())),
                "levels": pa.array([[np.packbits(x).tobytes() for x in levels]], pa.list_(pa.binary())),
                "slots": pa.array([slots.tobytes()], pa.binary()),
            }
        )

    schema = "bucket long, bits array<long>, levels array<binary>, slots binary"
    return held.groupBy(_bucket(buckets)).applyInArrow(build, schema)


def merge_into_index(arriving: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """All texts after ``arriving`` (distinct ``digest``, ``keep_id``, ``copies``) was looked up
    in ``index``: held ones with the largest id and the copies of both, and new ones."""

    def merge(new: pa.Table, held: pa.Table) -> pa.Table:
        digests = _as_words(new["digest"])
        winners = np.column_stack([new["keep_id"].to_numpy(), new["copies"].to_numpy()]).reshape(-1, 2)
        slots, known = np.empty((0, 6), np.uint64), np.zeros(len(digests), bool)
        if held.num_rows:
            row = held.to_pylist()[0]
            levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for x, n in zip(row["levels"], row["bits"], strict=True)]
            slots = np.frombuffer(row["slots"], np.uint64).reshape(-1, 6).copy()
            at = slots_of(digests, levels)
            known = (at >= 0) & (slots[at, :4] == digests).all(axis=1)
            at = at[known]
            slots[at, 4] = np.maximum(slots[at, 4].view(np.int64), winners[known, 0]).view(np.uint64)
            slots[at, 5] += winners[known, 1].view(np.uint64)
        slots = np.vstack([slots, np.hstack([digests, winners.view(np.uint64)])[~known]])
        raw = np.ascontiguousarray(slots[:, :4]).tobytes()
        return pa.table(
            {
                "digest": pa.array([raw[i : i + 32] for i in range(0, len(raw), 32)], pa.binary()),
                "keep_id": pa.array(slots[:, 4].copy().view(np.int64)),
                "copies": pa.array(slots[:, 5].copy().view(np.int64)),
            }
        )

    return arriving.groupBy(_bucket(buckets)).cogroup(index.groupBy("bucket")).applyInArrow(merge, _GROUP_SCHEMA)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("long").alias("bucket")


def exact_dedup(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", held_up_to: int | None = None
) -> DataFrame:
    """Which row of each group of identical texts stays: the one with the largest id.

    Texts with an id up to ``held_up_to`` count as held, the others arrive; by default the
    middle of the range of ids parts them. The result does not depend on where they part.

    Returns one row per input row: ``id`` (bigint), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (lower-case hex). A null text equals an empty one. Rows without an id are
    never kept and count towards no group; their ``keep_id`` is that of an equal text, or null.
    If ids repeat within a group, all rows with the largest id are kept. Other columns of
    ``docs`` are ignored, whatever their names.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    digests = stored(
        docs.select(F.col(id_column).cast("long").alias("id"), F.unhex(F.sha2(text, 256)).alias("digest")), "digests"
    )
    if held_up_to is None:
        low, high, count = digests.agg(F.min("id"), F.max("id"), F.count("id")).first()
        held_up_to = (low + high) // 2 if count else 0
    buckets = max(1, -(-digests.count() // BUCKET_DIGESTS))

    def groups(rows: DataFrame) -> DataFrame:
        return rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))

    index = stored(build_index(groups(digests.where(F.col("id") <= held_up_to)), buckets), "digest_index")
    winners = merge_into_index(groups(digests.where(F.col("id") > held_up_to)), index, buckets)
    return digests.join(winners, "digest", "left").select(
        "id",
        "keep_id",
        F.coalesce("copies", F.lit(0).cast("long")).alias("group_size"),
        F.coalesce(F.col("id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
