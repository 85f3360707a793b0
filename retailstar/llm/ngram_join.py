"""Near-duplicate texts: a Jaccard self-join on word shingles, returned as components.

Two texts link when the sets of their five-word shingles have a Jaccard similarity of at
least 0.75. The join is size-aware:

* **Small sets** are indexed by *every* subset that a similar set must share with them.
  A set of ``n`` shingles and one of ``m`` can only be similar if they have
  ``ceil(t (n + m) / (1 + t))`` shingles in common, so both list their subsets of that
  size and meet under at least one.
* **Large sets** would have too many subsets. They are indexed under the few dozen
  four-shingle subsets picked by shared random orders (the smallest members), which
  makes inverted lists of nearly identical texts only.
* **The boundary** is the largest size whose subsets are no more rows than a large set's
  list entries.

Texts that meet in a list form candidate groups. Inside a group the overlap of every pair
that could still join two components is counted exactly, by scanning inverted lists of
the group's full shingle sets in blocks of bounded size; no table of pairs is ever made.
Copies with equal sets are represented by one text, and a group's most connected text is
compared first, so a group of a million near copies costs one comparison each plus those
of the few texts not similar to it.

Shingles are 64-bit hashes. A pair of large sets at exactly the threshold meets in no list
with probability 3e-11; small sets always meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import slices
from retailstar.llm.components import connected_components, stored
from retailstar.llm.hot_keys import join_per_key
from retailstar.llm.membership import bit_table, is_set, place
from retailstar.llm.words import WordHashes, mixed, split_words


@dataclass(frozen=True)
class JaccardJoin:
    """Parameters. ``lists`` and ``list_width``: number of inverted lists a large set
    enters, and shingles in the subset that names one. ``block``: texts that one task
    compares with one another."""

    words: int = 5
    percent: int = 75
    lists: int = 64
    list_width: int = 4
    block: int = 1000

    def least_overlap(self, n: int, m: int) -> int:
        """Shingles that sets of sizes ``n`` and ``m`` share at least when they link."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def partners(self, n: int) -> range:
        return range(-(-self.percent * n // 100), 100 * n // self.percent + 1)

    def subset_rows(self, n: int, boundary: int) -> int:
        """Subsets that a set of ``n`` shingles lists to meet all partners when one of
        the two has at most ``boundary`` shingles."""
        return sum(math.comb(n, self.least_overlap(n, m)) for m in self.partners(n) if min(n, m) <= boundary)

    @property
    def boundary(self) -> int:
        return boundary_by_cost(self)


@cache
def boundary_by_cost(join: JaccardJoin) -> int:
    """The largest set size for which listing all subsets costs no more rows than
    entering the inverted lists of large sets."""
    size = 0
    while join.subset_rows(size + 1, size + 1) <= join.lists:
        size += 1
    return size


def shingles(text: str | None, width: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, A-Z lower-cased. A text of
    fewer words is one shingle; one without words has none."""
    words = split_words(text)
    if not words:
        return np.empty(0, np.uint64)
    one = hashes.of([w.lower() for w in words])
    short = len(one) < width
    span = len(one) if short else width
    total = np.zeros(len(one) - span + 1, np.uint64)
    for k in range(span):
        total = total * np.uint64(0x9E3779B97F4A7C15) + one[k : len(one) - span + 1 + k]
    return np.unique(mixed(total + np.uint64(span) if short else total))


@cache
def _orders(join: JaccardJoin) -> np.ndarray:
    picks = np.random.default_rng(20).integers(0, 1 << 31, join.lists * join.list_width, dtype=np.uint32)
    return (picks * np.uint32(2) + np.uint32(1))[:, None]


def list_names(found: np.ndarray, join: JaccardJoin) -> np.ndarray:
    """Names of the lists that a shingle set enters, as described for the module."""
    n, names = len(found), []
    for m in join.partners(n) if n else ():
        if min(n, m) <= join.boundary:
            size = join.least_overlap(n, m)
            sets = np.array(list(combinations(found.tolist(), size)), np.uint64)
            name = np.full(len(sets), min(n, m) * 1_000_003 + max(n, m), np.uint64)
            for k in range(size):
                name = mixed(name + sets[:, k])
            names.append(name)
    if n > join.boundary:
        short = (found >> np.uint64(32)).astype(np.uint32)
        orders = _orders(join)
        least = np.full(len(orders), 0xFFFFFFFF, np.uint32)
        for start in range(0, n, 4096):
            np.minimum(least, (short[None, start : start + 4096] * orders).min(axis=1), out=least)
        least = least.reshape(join.lists, join.list_width).astype(np.uint64)
        name = np.arange(1, join.lists + 1, dtype=np.uint64) << np.uint64(40)
        for k in range(join.list_width):
            name = mixed(name + least[:, k])
        names.append(name)
    return np.unique(np.concatenate(names)) if names else np.empty(0, np.uint64)


def _sketches(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Per text: number of shingles, a 128-bit name of the set, and its lists."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            sizes, first, second, names = [], [], [], []
            for text in batch.column(1).to_pylist():
                found = shingles(text, join.words, hashes)
                sizes.append(len(found))
                first.append(int(mixed(found).sum(dtype=np.uint64)))
                second.append(int(mixed(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                names.append(list_names(found, join))
            ends = np.cumsum([0, *map(len, names)]).astype(np.int32)
            values = np.concatenate(names).view(np.int64) if names else np.empty(0, np.int64)
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                ],
                ["id", "n_shingles", "set_a", "set_b", "lists"],
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, lists array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, join: JaccardJoin) -> DataFrame:
    """Add the full ``shingles`` to the texts in ``wanted`` (with a column ``id``). A table of bits
    keeps most other texts from being cut into shingles and shuffled."""
    table = docs.sparkSession.sparkContext.broadcast(bit_table(wanted))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches):
            chosen = batch.filter(pa.array(is_set(table.value, batch.column("place").to_numpy())))
            found = [shingles(t, join.words, hashes).tobytes() for t in chosen.column("text").to_pylist()]
            yield pa.record_batch([chosen.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    texts = docs.select("id", "text", place("id").alias("place"))
    return texts.mapInArrow(sets, "id long, shingles binary").join(wanted, "id")


def _linked(overlap: np.ndarray, n: np.ndarray, m: np.ndarray, percent: int) -> np.ndarray:
    return 100 * overlap >= percent * (n + m - overlap)


def _group_sizes(sets: DataFrame) -> DataFrame:
    return sets.groupBy("grp").agg(F.count(F.lit(1)).alias("n"))


def _compare_with_hub(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Every text of a large group against the group's hub: (id, hub, near)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            near = []
            for one, other in zip(batch.column("shingles").to_pylist(), batch.column("centre").to_pylist(), strict=True):
                x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                overlap = len(np.intersect1d(x, y, assume_unique=True))
                near.append(bool(_linked(overlap, len(x), len(y), join.percent)))
            yield pa.record_batch([batch.column("id"), batch.column("hub"), pa.array(near)], ["id", "hub", "near"])

    centres = sets.where("id = hub").select("grp", F.col("shingles").alias("centre"))
    return join_per_key(sets, centres, "grp", _group_sizes(sets)).select("id", "hub", "shingles", "centre").mapInArrow(
        compare, "id long, hub long, near boolean"
    )


def scan_lists(ids: np.ndarray, probes: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the texts ``ids`` as all similar pairs with a probe would.

    Builds inverted lists of all sets, and for each probe counts how often every text
    occurs in the lists of the probe's shingles: the exact overlaps.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    label = np.arange(len(sets))
    one, other = [], []
    for p in np.flatnonzero(probes):
        start, end = np.searchsorted(values, sets[p], "left"), np.searchsorted(values, sets[p], "right")
        runs = end - start
        at = np.repeat(start - np.concatenate([[0], np.cumsum(runs)[:-1]]), runs) + np.arange(runs.sum())
        overlap = np.bincount(owner[at], minlength=len(sets))
        near = np.flatnonzero(_linked(overlap, sizes[p], sizes, percent) & (overlap > 0))
        one.append(np.full(len(near), p))
        other.append(near)
    if one:
        a, b = np.concatenate(one), np.concatenate(other)
        while True:  # smallest index of each component
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if np.array_equal(before, label):
                break
    return [(int(ids[i]), int(ids[root])) for i, root in enumerate(label) if i != root]


def _scan_groups(tasks: DataFrame, join: JaccardJoin) -> DataFrame:
    def scan(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        links = scan_lists(table["id"].to_numpy(), table["probe"].to_numpy(), sets, join.percent)
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return tasks.groupBy("task").applyInArrow(scan, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Component of every text under the similarity described for the module.

    Returns one row per input row: ``id`` (bigint), ``n_shingles`` and ``component_id``,
    the smallest id reachable over links, itself included. Null, empty and blank texts
    have no shingles and are components of their own; so is a row without an id, whose
    ``component_id`` is null. Other columns of ``docs`` are ignored, whatever their
    names. Ids are expected to be unique; rows that share an id share a component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sketches = stored(_sketches(docs, join), "sketches")
    copies = (
        sketches.where("n_shingles > 0 and id is not null")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("id").alias("first_id"))
    )
    firsts = stored(copies, "sets")
    entries = sketches.join(firsts.select(F.col("first_id").alias("id")), "id", "left_semi").select(
        "id", F.explode("lists").alias("list")
    )
    lists = entries.groupBy("list").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("b")).where("n > 1")
    meetings = stored(
        entries.join(lists, "list").groupBy(F.col("id").alias("a"), "b").agg(F.sum("n").alias("n")), "meetings"
    )
    groups = connected_components(meetings).select(F.col("node").alias("id"), F.col("root").alias("grp"))
    members = stored(
        meetings.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")).join(groups, "id"), "members"
    )
    hubs = stored(
        members.groupBy("grp").agg(F.count(F.lit(1)).alias("members"), F.max_by("id", F.struct("n", "id")).alias("hub")), "groups"
    )
    grouped = join_per_key(members, hubs, "grp", hubs.select("grp", F.col("members").alias("n")))
    sets = stored(_shingle_sets(docs, grouped.select("id", "grp", "members", "hub"), join), "shingles")

    large = sets.where(F.col("members") > join.block)
    against_hub = stored(_compare_with_hub(large, join), "hubs")
    far = against_hub.where("not near").select("id", F.lit(True).alias("far"))
    links = against_hub.where("near and id <> hub").select(F.col("id").alias("a"), F.col("hub").alias("b"))
    links = links.unionAll(_scan_groups(_tasks(sets, large, far, members, join), join))
    roots = connected_components(links).select(F.col("node").alias("first_id"), "root")
    return (
        sketches.select("id", "n_shingles", "set_a", "set_b")
        .join(firsts, ["set_a", "set_b", "n_shingles"], "left")
        .join(roots, "first_id", "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("root", "first_id", "id")).alias("component_id"))
    )


def _tasks(sets: DataFrame, large: DataFrame, far: DataFrame, members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Deal the sets out to tasks of bounded size: (task, id, probe, shingles).

    Small groups share tasks by hash. A large group is cut into blocks of texts, and the
    texts not similar to its hub (the only ones whose links are still unknown) into
    blocks of probes; each pair of blocks is one task. Tasks are numbered by hash; two that share a
    number are compared together, which finds no less.
    """
    buckets = max(1, -(-members.count() // join.block) * 2)
    small = sets.where(F.col("members") <= join.block).select(
        F.pmod(F.xxhash64("grp"), F.lit(buckets)).cast("long").alias("task"),
        "id",
        F.lit(True).alias("probe"),
        "shingles",
    )
    blocks = F.ceil(F.col("members") / join.block)
    probes = large.join(far, "id", "left_semi")
    probe_blocks = probes.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / join.block).alias("probe_blocks"))

    def block(n):
        return F.pmod(F.xxhash64("id"), n)

    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), n - 1))

    as_members = join_per_key(large, probe_blocks, "grp", _group_sizes(large)).select(
        "grp", block(blocks).alias("i"), every(F.col("probe_blocks")).alias("j"), "id", "shingles"
    )
    as_probes = join_per_key(probes, probe_blocks, "grp", _group_sizes(probes)).select(
        "grp", "members", block(F.col("probe_blocks")).alias("j"), "id", "shingles"
    ).select("grp", every(blocks).alias("i"), "j", "id", "shingles")
    cut = as_members.withColumn("probe", F.lit(False)).unionByName(as_probes.withColumn("probe", F.lit(True)))
    return small.unionByName(cut.select(F.xxhash64("grp", "i", "j").alias("task"), "id", "probe", "shingles"))
