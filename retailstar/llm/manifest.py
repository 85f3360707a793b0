"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Every source has a tree of its own, in which runs of three neighbouring nodes are hashed into their parent
until one is left; the roots of all sources form one more tree. A tree is built in blocks of ``3^6``
leaves, aligned so that each block is a subtree. The nodes of a block are appended to a log in the order
in which they are completed. In that order the place of a node follows from the last leaf below it,
so a proof picks its siblings from the log without searching or storing the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches
from retailstar.llm.components import stored
from retailstar.operators import global_rank

RUN = 3
BLOCK_LEVELS = 6
BLOCK_LEAVES = RUN**BLOCK_LEVELS
#: Sources whose sizes are sent to every task; sizes of more sources are joined by a shuffle.
BROADCAST_SOURCES = 100_000

_PATH = "array<struct<left: string, right: string>>"
_BLOCK = "tree string, block bigint, nodes bigint, ids array<bigint>, received array<string>, log array<string>"
_NODE = f"tree string, place bigint, id bigint, digest string, received string, top string, path {_PATH}"


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values. Each is written with its length in bytes, so that no two rows are written alike."""
    as_text = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in as_text]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def levels_above(nodes: int) -> int:
    """Levels that a tree of ``nodes`` leaves needs, up to those of one block."""
    level = 0
    while nodes > 1 and level < BLOCK_LEVELS:
        nodes, level = -(-nodes // RUN), level + 1
    return level


def completion_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of a block in the order of their completion: every parent follows its last child."""
    log, open_runs = [], [[] for _ in range(levels)]
    for i, node in enumerate(leaves):
        log.append(node)
        for run in open_runs:
            run.append(node)
            if len(run) < RUN and i + 1 < len(leaves):
                break
            node = digest(*run)
            run.clear()
            log.append(node)
    return log


def log_places(level: int, nodes: np.ndarray, leaves: int, levels: int) -> np.ndarray:
    """Places in the log of ``nodes``, counted from the left on their level (0: leaves).

    When a node is completed, its last leaf ``e`` and the leaves before it have completed ``e // 3^q`` nodes
    of each level ``q`` before those that end with ``e``; of these, one per level comes before the node."""
    last = np.minimum((nodes + 1) * RUN**level, leaves) - 1
    return level + sum(last // RUN**q for q in range(levels + 1))


def _build_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    nodes = table["nodes"][0].as_py()
    log = completion_log(table["digest"].to_pylist(), levels_above(nodes))
    first = table.slice(0, 1)
    lists = {"ids": table["id"], "received": table["received"]}
    columns = {"tree": first["tree"], "block": first["block"], "nodes": first["nodes"]}
    columns |= {name: pa.array([values.to_pylist()], pa.list_(values.type)) for name, values in lists.items()}
    return pa.table(columns | {"log": pa.array([log], pa.list_(pa.string()))})


def sibling_paths(log: pa.Array, leaves: int, levels: int) -> pa.ListArray:
    """For every leaf of a block its siblings on each level, joined: those to its left and those to its right."""
    own = np.arange(leaves)
    sides = {"left": [], "right": []}
    for level in range(levels):
        node = own // RUN**level
        on_level = -(-leaves // RUN**level)
        pieces = {"left": [], "right": []}
        for place in range(RUN):
            sibling = node // RUN * RUN + place
            exists = sibling < on_level
            texts = log.take(pa.array(log_places(level, np.minimum(sibling, on_level - 1), leaves, levels)))
            pieces["left"].append(pc.if_else(pa.array(exists & (sibling < node)), texts, ""))
            pieces["right"].append(pc.if_else(pa.array(exists & (sibling > node)), texts, ""))
        for side, texts in pieces.items():
            sides[side].append(pc.binary_join_element_wise(*texts, ""))
    if not levels:
        empty = pa.array([], pa.string())
        steps = pa.StructArray.from_arrays([empty, empty], ["left", "right"])
    else:
        # Levels stand one after the other; a leaf needs one step of each.
        by_leaf = pa.array(np.arange(levels * leaves).reshape(levels, leaves).T.ravel())
        steps = pa.StructArray.from_arrays([pa.concat_arrays(sides[s]).take(by_leaf) for s in sides], list(sides))
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1, dtype=np.int32) * levels), steps)


def _prove_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            ids, log, nodes = row["ids"].values, row["log"].values, row["nodes"].as_py()
            leaves, levels = len(ids), levels_above(nodes)
            own = np.arange(leaves)
            inner = sibling_paths(log, leaves, levels)
            above = len(row["above"].values)
            # The way from the block to the top is the same for all its leaves.
            joined = pa.concat_arrays([inner.values, row["above"].values.cast(inner.values.type)])
            steps = np.concatenate([own[:, None] * levels + np.arange(levels), np.tile(leaves * levels + np.arange(above), (leaves, 1))], 1)
            path = pa.ListArray.from_arrays(
                pa.array(np.arange(leaves + 1, dtype=np.int32) * (levels + above)), joined.take(pa.array(steps.ravel().astype(np.int64)))
            )
            columns = {
                "tree": pa.repeat(row["tree"], leaves),
                "place": pa.array(row["block"].as_py() * BLOCK_LEAVES + own),
                "id": ids,
                "digest": log.take(pa.array(log_places(0, own, leaves, levels))),
                "received": row["received"].values,
                "top": pa.repeat(row["top"], leaves),
                "path": path,
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def grow(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of all trees, from the leaves up; in the last table every tree is one block.

    ``nodes`` has ``tree``, ``place`` (from 0), ``nodes`` (leaves of the tree), ``digest``, ``id`` and ``received``."""
    grown = []
    while True:
        # Dealt by block, also where the nodes already lie together by tree: one tree may hold most of them.
        placed = nodes.withColumn("block", F.floor(F.col("place") / BLOCK_LEAVES)).repartition("tree", "block")
        grown.append(stored(placed.groupBy("tree", "block").applyInArrow(_build_block, _BLOCK), "manifest"))
        if grown[-1].where("block > 0").isEmpty():
            return grown
        nodes = grown[-1].select(
            "tree",
            F.col("block").alias("place"),
            F.ceil(F.col("nodes") / BLOCK_LEAVES).alias("nodes"),
            F.element_at("log", -1).alias("digest"),
            F.lit(None).cast("bigint").alias("id"),
            F.lit(None).cast("string").alias("received"),
        )


def prove(grown: Sequence[DataFrame], tops: DataFrame) -> DataFrame:
    """Every leaf with its siblings up to the end of the path that ``tops`` (``tree``, ``top``, ``above``) gives its tree."""
    above = tops.select("tree", F.lit(0).cast("bigint").alias("block"), "top", "above")
    for blocks in reversed(grown):
        leaves = map_batches(blocks.join(above, ["tree", "block"]), _prove_blocks, _NODE)
        above = leaves.select("tree", F.col("place").alias("block"), "top", F.col("path").alias("above"))
    return leaves


def dataset_manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    id_column: str = "doc_id",
    source_column: str = "source",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """Digest every row, every source and the dataset, with a proof for every row.

    Returns one row per input row: ``id``, ``leaf`` (digest of ``columns``), ``subroot`` of its source, ``root`` of the dataset,
    ``path`` (from the row's run to the root, the digests left and right of the way) and ``folded_root``: the root
    that follows from the row as received and ``path``. A copy of the dataset is checked by naming, in ``received``, the columns
    that hold the received values of published ones; by default the published row itself is folded.

    Rows of a source stand in order of id, null first, and equal ids in order of their digests. Sources stand in
    order of code points, null first. Null values have a mark of their own and differ from empty ones. An empty table gives an
    empty result. Columns not named are ignored.

    Texts are read once and not shuffled. Rows are placed by a range-partitioned sort of their digests, and a source of any size
    is cut into blocks of 729 rows.
    """
    received = dict(received or {})
    leaf = leaf_digest([F.col(c) for c in columns])
    as_received = leaf_digest([F.col(received.get(c, c)) for c in columns]) if received else F.lit(None).cast("string")
    # A prefix keeps the order of the sources and tells null from empty.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    rows = stored(
        docs.select(tree.alias("tree"), F.col(id_column).cast("bigint").alias("id"), leaf.alias("digest"), as_received.alias("received")),
        "leaves",
    )
    ranked = global_rank(rows, [F.asc("tree"), F.asc_nulls_first("id"), F.asc("digest"), F.asc("received")], "place")
    sizes = stored(ranked.groupBy("tree").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes")), "sources")
    if sizes.count() <= BROADCAST_SOURCES:
        sizes = F.broadcast(sizes)
    sources = grow(ranked.join(sizes, "tree").withColumn("place", F.col("place") - F.col("first")).drop("first"))

    roots = global_rank(sources[-1].select("tree", F.element_at("log", -1).alias("digest")), [F.asc("tree")], "id")
    dataset = grow(
        roots.select(
            F.lit("").alias("tree"),
            (F.col("id") - 1).alias("place"),
            F.lit(roots.count()).cast("bigint").alias("nodes"),
            "digest",
            "id",
            F.lit(None).cast("string").alias("received"),
        )
    )
    last = dataset[-1].select("tree", F.element_at("log", -1).alias("top"), F.array().cast(_PATH).alias("above"))
    root = last.first()  # a single row: the tree of the sources
    below_root = prove(dataset, last).select("id", F.col("path").alias("above"))
    tops = roots.join(below_root, "id").select("tree", F.col("digest").alias("top"), "above")
    folded = F.aggregate(
        "path", F.coalesce("received", "digest"), lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]).cast("binary"), 256)
    )
    return prove(sources, tops).select(
        "id",
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        F.lit(root["top"] if root else None).cast("string").alias("root"),
        "path",
        folded.alias("folded_root"),
    )
