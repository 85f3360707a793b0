"""Deduplication operators against brute force over the same texts."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from retailstar.llm.components import connected_components
from retailstar.llm.exact_dedup import exact_dedup, perfect_hash, slots_of
from retailstar.llm.ngram_join import JaccardJoin, near_duplicates, scan_lists
from retailstar.llm.substrings import remove_repeated_passages
from tests.llm.conftest import ODD_TEXTS, PROSE


def words(text):
    return (text or "").encode().split()


def smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def similar(texts, percent=75):
    sets = {}
    for i, text in texts.items():
        found = [w.lower() for w in words(text)]
        runs = zip(*(found[k:] for k in range(5)), strict=False) if len(found) >= 5 else [tuple(found)] * bool(found)
        sets[i] = set(runs)
    lists = defaultdict(list)
    for i, found in sets.items():
        for s in found:
            lists[s].append(i)
    links = set()
    for i, found in sets.items():
        shared = defaultdict(int)
        for s in found:
            for j in lists[s]:
                shared[j] += 1
        links |= {(i, j) for j, n in shared.items() if i < j and 100 * n >= percent * (len(found) + len(sets[j]) - n)}
    return sets, smallest_reachable(texts, links)


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_match_brute_force(documents, document_texts, block):
    sets, expected = similar(document_texts)
    found = near_duplicates(documents, join=JaccardJoin(block=block)).collect()
    assert {r.id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert {r.id: r.component_id for r in found} == expected


def test_near_duplicates_of_small_sets(spark):
    random = np.random.default_rng(3)
    texts = {i: " ".join(f"w{w}" for w in np.sort(random.choice(14, random.integers(5, 15), replace=False))) for i in range(400)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    assert {r.id: r.component_id for r in near_duplicates(docs).collect()} == similar(texts)[1]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(ODD_TEXTS)
    by_id = {r.id: r for r in found}
    assert by_id[None].component_id is None and by_id[None].n_shingles == len(words(PROSE)) - 4
    assert by_id[80].component_id == by_id[90].component_id == 70
    assert by_id[40].component_id == 30 and by_id[10].n_shingles == 0 and by_id[10].component_id == 10
    assert near_duplicates(no_docs).count() == 0


def test_subset_lists_are_used_up_to_the_boundary():
    join = JaccardJoin()
    assert join.subset_rows(join.boundary, join.boundary) <= join.lists < join.subset_rows(join.boundary + 1, join.boundary + 1)


def test_scan_finds_links_of_probes_only():
    sets = [np.arange(0, 100, dtype=np.uint64), np.arange(5, 105, dtype=np.uint64), np.arange(500, 600, dtype=np.uint64), np.arange(502, 602, dtype=np.uint64)]
    ids = np.array([7, 8, 9, 10])
    assert scan_lists(ids, np.array([True, False, False, False]), sets, 75) == [(8, 7)]
    assert scan_lists(ids, np.ones(4, bool), sets, 75) == [(8, 7), (10, 9)]


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(200, 200), (None, 3), (90, 6), (6, 90)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 91)}


@pytest.mark.parametrize("held_up_to", [None, -1, 10**9])
def test_exact_dedup_matches_brute_force(documents, document_texts, held_up_to):
    groups = defaultdict(list)
    for i, text in document_texts.items():
        groups[text or ""].append(i)
    expected = {
        (i, max(ids), len(ids), i == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_dedup(documents, held_up_to=held_up_to).collect()} == expected


def test_exact_dedup_of_odd_rows(odd_docs, no_docs):
    found = {r.id: r for r in exact_dedup(odd_docs).collect()}
    assert len(found) == len(ODD_TEXTS)
    assert (found[0].keep_id, found[0].group_size, found[10].kept) == (10, 2, True)
    assert not found[None].kept and found[None].keep_id == 70
    assert exact_dedup(no_docs).count() == 0


def test_perfect_hash_gives_each_digest_a_slot_without_gaps():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    levels = perfect_hash(digests[:4000])
    assert sorted(slots_of(digests[:4000], levels)) == list(range(4000))
    assert slots_of(digests[4000:], levels).max() < 4000


def without_repeats(texts, width=13):
    first = {}
    for i in sorted(texts):
        found = words(texts[i])
        for k in range(len(found) - width + 1):
            first.setdefault(tuple(found[k : k + width]), i)
    result = {}
    for i, text in texts.items():
        found = words(text)
        gone = set()
        for k in range(len(found) - width + 1):
            if first[tuple(found[k : k + width])] < i:
                gone |= set(range(k, k + width))
        result[i] = (len(found), len(gone), b" ".join(w for k, w in enumerate(found) if k not in gone).decode())
    return result


@pytest.mark.parametrize("windows", [2_000_000, 5_000])
def test_repeated_passages_match_brute_force(documents, document_texts, windows, monkeypatch):
    monkeypatch.setattr("retailstar.llm.substrings.TASK_WINDOWS", windows)
    found = {}
    for r in remove_repeated_passages(documents).collect():
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:], strict=False))
        found[r.id] = (r.n_words, sum(s.stop - s.start for s in r.removed), r.kept_text)
    assert found == without_repeats(document_texts)


def test_repeated_passages_of_odd_rows(odd_docs, no_docs):
    found = {r.id: r for r in remove_repeated_passages(odd_docs).collect()}
    expected = without_repeats({10 * i: t for i, t in enumerate(ODD_TEXTS) if i != 6})
    assert {i: r.kept_text for i, r in found.items() if i is not None} == {i: e[2] for i, e in expected.items()}
    assert found[None].removed == [] and found[None].kept_text == PROSE
    assert remove_repeated_passages(no_docs).count() == 0
