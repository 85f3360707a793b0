"""Digests and proofs against a Merkle tree built in plain Python, and logs against the tree they hold."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm import jobs
from retailstar.llm.manifest import BLOCK_LEAVES, completion_log, dataset_manifest, levels_above, log_places


def joined(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row, text_column="text"):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row[text_column])
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree_of(leaves):
    """Root of a tree and, for every leaf, the siblings to the left and right on each level."""
    nodes, below, paths = list(leaves), [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    paths[leaf].append(("".join(nodes[run[0] : node]), "".join(nodes[node + 1 : run[-1] + 1])))
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        nodes = [joined(*(nodes[node] for node in run)) for run in runs]
    return nodes[0], paths


def expected(rows, received="text"):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted(by_source[source], key=lambda r: (r.doc_id is not None, r.doc_id, leaf_of(r), leaf_of(r, received)))
        trees.append((own, *tree_of([leaf_of(r) for r in own])))
    root, upper = tree_of([subroot for _, subroot, _ in trees])
    result = []
    for (own, subroot, paths), above in zip(trees, upper, strict=True):
        for row, path in zip(own, paths, strict=True):
            node = leaf_of(row, received)
            for left, right in path + above:
                node = joined(left, node, right)
            proof = joined(*(side for step in path + above for side in step))
            result.append((row.doc_id, leaf_of(row), subroot, root, proof, node, node == root))
    return sorted(result, key=repr)


def found(docs, received=None):
    return sorted((tuple(r)[:7] for r in jobs.document_manifest(docs, received).collect()), key=repr)


def test_manifest_matches_brute_force_on_documents(spark, documents):
    copy = documents.withColumn("copy", F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    got = found(copy, {"text": "copy"})
    assert got == expected(copy.collect(), "copy")
    assert {r[6] for r in got} == {True, False}


def test_odd_rows_and_a_source_of_several_blocks(spark):
    rows = [(i, f"t{i}", "big") for i in range(2 * BLOCK_LEAVES + 1)]
    # Made up: null and empty values, repeated ids and rows, a lone row, a very long text.
    rows += [(None, "a", None), (None, None, None), (3, "", None), (3, "", None), (3, None, ""), (4, "é" * 300_000, "sólo"), (-5, "x", "=")]
    docs = spark.createDataFrame([(i, t, "en", s, None, "x", 0) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars int, path string, place int")
    got = found(docs.repartition(4))
    assert got == expected(docs.collect())
    assert all(r[6] for r in got)
    assert dataset_manifest(docs.where("false")).count() == 0
    alone = found(docs.where("doc_id = 4"))
    assert alone == expected(docs.where("doc_id = 4").collect())


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 9, 10, 26, 27, 28, 80])
def test_places_in_the_log_follow_from_the_last_leaf(leaves):
    for levels in {levels_above(leaves), 4}:  # a last block is as high as the others of its tree
        names = [str(i) for i in range(leaves)]
        log = completion_log(names, levels)
        level = names
        for up in range(levels + 1):
            places = log_places(up, np.arange(len(level)), leaves, levels)
            assert [log[p] for p in places] == level
            level = [joined(*level[k : k + 3]) for k in range(0, len(level), 3)]
        assert len(log) == places[-1] + 1
