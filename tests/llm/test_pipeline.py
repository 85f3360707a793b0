"""The whole pipeline over tables with repeated rows, shared ids, odd texts and clashing column names."""

from __future__ import annotations

import os
from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tests.llm.conftest import ODD_TEXTS

ENGLISH = "the harbour of the old town lay quiet in the morning and number {} of its boats came home with very little fish for the market"
GERMAN = "der alte Hafen lag am Morgen still und Boot Nummer {} kam mit sehr wenig Fisch für den Markt nach Hause zurück"


@pytest.fixture(scope="module")
def docs(spark):
    """Made up: two languages and sources, and rows that share ids or have none."""
    texts = [(i, (GERMAN if i % 3 else ENGLISH).format(f"{i} {i * 7} x{i} y{i} z{i}") + f" {i}", "de" if i % 3 else "en", f"s{i % 2}") for i in range(240)]
    extra = [texts[5], texts[5], (7, ENGLISH.format("seven"), "en", "s0"), (None, texts[9][1], "en", "s1"), (None, ENGLISH.format("none"), "en", None)]
    odd = [(1000 + i, text, None, "s0") for i, text in enumerate(ODD_TEXTS)] + [(2000, ENGLISH.format("long ") * 20_000, "en", "s1")]
    rows = [(*r, len(r[1] or ""), "x", 1, "y") for r in texts + extra + odd]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, had_id string, id int, `a.b` string").repartition(3)


def test_every_stage_treats_each_row_by_its_text(spark, docs, scratch):
    names, current = docs.columns, docs
    for i, (name, stage) in enumerate(STAGES[:-1]):
        path = os.path.join(scratch, f"stage-{i}-{id(docs)}")
        stage(spark, current, "").write.parquet(path)
        current = spark.read.parquet(path)
        assert current.columns == names
        rows = current.collect()
        assert {r["had_id"] for r in rows} == {"x"}
        texts = Counter(r.text for r in rows)
        if name == "language identification":
            kept = {r.text for r in docs.collect()} - {None, ""}
            assert texts[ENGLISH.format("seven")] == 1 and sum(r.doc_id == 5 for r in rows) == 3 and len(texts) <= len(kept)
        elif name != "source mixing":
            assert max(texts.values()) == 1
            assert texts[ENGLISH.format("none")] + texts[ENGLISH.format("seven")] >= 1
    assert STAGES[-1][1](spark, current, "").count() == current.count()


def test_stages_take_empty_tables(spark, docs):
    for name, stage in STAGES[1:]:
        assert stage(spark, docs.where("false"), "").count() == 0, name
    assert STAGES[0][1](spark, docs.where("false"), "").count() == 0


def test_run_ends_with_token_ids(spark, docs, scratch):
    root = os.path.join(scratch, f"corpus-{id(docs)}")
    docs.write.parquet(f"{root}/documents.parquet")
    found = run(spark, root).collect()
    assert found and all(r.n_tokens > 0 and len(r.ids_sha256) == 64 for r in found)
    assert corpus_pipeline.STAGES[0][0] == "language identification"
