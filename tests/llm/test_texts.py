"""Operators on single texts: quality rules, languages, tokens, mixing, boilerplate and chats."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from corpus_pipeline import STAGES, keep_identified_languages
from retailstar.llm import bpe, language, token_counts
from retailstar.llm.boilerplate import drop_boilerplate, visible_lines
from retailstar.llm.chat import escape, format_conversations, read_back, unescape
from retailstar.llm.jobs import RANKS_FILE, TOKENIZER_FILE, held_out
from retailstar.llm.mixing import mix_sources
from retailstar.llm.pretokens import SPLIT_PATTERN, Splitter
from retailstar.llm.quality import Bands, measure, quality_rules
from tests.llm.conftest import ODD_TEXTS, PROSE


@pytest.fixture(scope="module")
def ranks(spark, tokenizer_dir):
    return bpe.ByteBpe.read(spark, os.path.join(tokenizer_dir, RANKS_FILE))


@pytest.fixture(scope="module")
def reference_encoding(spark, tokenizer_dir):
    ranks = bpe.read_ranks(spark, os.path.join(tokenizer_dir, RANKS_FILE))
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def strange_strings(count: int) -> list[str]:
    """Made-up strings of pieces that tokenizers treat in special ways."""
    draw = random.Random(5)
    pieces = ["a", "aa", " ", "  ", "-", "==", "\n", "\t", "\r\n", "é", "'s", "'", "1", "²", "the", " the", "\x85", "\xa0", "　", "\x1c", "漢", "😀", "​", "<|endoftext|>", "\\"]
    return ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 40))) for _ in range(count)]


# Quality rules


def base_statistics(text):
    words = (text or "").encode().split()
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.encode().split():
            repeated += line in seen
            seen.add(line)
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered))


def test_quality_statistics_match_brute_force(documents, document_texts):
    for r in quality_rules(documents).collect():
        expected = base_statistics(document_texts[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert r.kept == (r.in_bands and not r.base_failed)


def test_bands_reject_repetition_and_noise():
    prose = " ".join(random.Random(1).choices(PROSE.split(), k=40)) + " "
    varied = " ".join("".join(random.Random(i).choices("etaoinshrdlu", k=6)) for i in range(3000))
    noise = "".join(map(chr, np.random.default_rng(1).integers(33, 127, 9000)))
    work = zstandard.ZstdCompressor(level=3)
    kept = [measure(t, Bands(), work)[-1] for t in (varied, prose * 200, noise, varied[:9000] + "spam " * 6000)]
    assert kept == [True, False, False, False]


def test_long_texts_cannot_hide_a_bad_part():
    draw = random.Random(3)
    prose = " ".join("".join(draw.choices("etaoinshrdlu", k=6)) for _ in range(15_000))
    # Made up: random letters and digits, and one phrase again and again.
    noise = "".join(draw.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=90_000))
    spam = "buy cheap watches now " * 4000
    work = zstandard.ZstdCompressor(level=3)
    texts = [prose, prose[:8200], prose + noise, prose + spam, prose[:50_000] + noise[:9000] + prose[50_000:], prose + noise[:4000]]
    assert [measure(t, Bands(), work)[-1] for t in texts] == [True, True, False, False, False, False]


def test_quality_of_odd_rows(odd_docs, no_docs):
    rows = quality_rules(odd_docs).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(r.base_failed and not r.kept and r.ratio is None for r in rows if r.id in (0, 10))
    assert quality_rules(no_docs).count() == 0


# Languages


def test_languages_of_held_out_texts(documents):
    model = language.train(documents.where(~held_out()))
    assert np.all(np.diag(model.transitions) > model.transitions.mean(axis=1))
    found = documents.select("doc_id", "text", "lang").where(held_out()).join(language.predict(documents, model), F.expr("doc_id = id"))
    rows = found.where("lang is not null and length(text) > 100").collect()
    assert sum(r.lang == r.language for r in rows) >= 0.95 * len(rows) > 100
    assert all(0.5 < r.score <= 1 for r in rows if r.lang == r.language and len(r.text) > 1000)


def test_switching_texts_are_labelled_word_by_word():
    english, spanish = "the house with and this that would from there", "la casa con y esta que desde donde entonces"
    draw = random.Random(2)
    texts = [(" ".join(draw.choices(t.split(), k=60)), name) for t, name in ((english, "en"), (spanish, "es")) for _ in range(60)]
    model = language.fit(texts)
    mixed = (" ".join(draw.choices(english.split(), k=30)) + " " + " ".join(draw.choices(spanish.split(), k=30))).encode().split()
    found, _ = language.Labeller(model).words([mixed])
    assert [model.languages[i] for i in found.argmax(axis=1)] == ["en"] * 30 + ["es"] * 30


def test_all_of_a_text_without_spaces_counts(spark):
    english, spanish = "the house with and this that would from there", "la casa con y esta que desde donde entonces"
    draw = random.Random(2)
    texts = [("".join(draw.choices(t.split(), k=200)), name) for t, name in ((english, "en"), (spanish, "es")) for _ in range(60)]
    mixed = "".join(draw.choices(english.split(), k=15)) + "".join(draw.choices(spanish.split(), k=150))
    found = language.predict(spark.createDataFrame([(1, mixed)], "doc_id long, text string"), language.fit(texts)).first()
    assert found.language == "es" and 0.8 < found.score < 0.97


def test_rare_languages_and_long_texts_are_learned(spark):
    draw = random.Random(6)
    rows = [(i, PROSE, f"l{i // 2:03}") for i in range(420)] + [(900, "la casa con y esta", "rare")]
    rows += [(1000 + i, " ".join(draw.choices("das haus mit und dieses aus dort".split(), k=8000)), "long") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert set(language.train(docs).languages) == {r[2] for r in rows}
    few = language.train(docs.where("lang in ('l000', 'l001', 'long')"))
    assert language.predict(docs.where("doc_id = 1000"), few).first().language == "long"


def test_texts_in_several_languages_are_kept(spark):
    words = {
        "en": "the house with and this that would from there",
        "es": "la casa con y esta que desde donde entonces",
        "de": "das haus mit und dieses der würde aus dort",
    }
    draw = random.Random(2)

    def say(name, k):
        return " ".join(draw.choices(words[name].split(), k=k))

    rows = [(100 + i, say(name, 60), name) for i, name in enumerate([*words] * 60)]
    # Made up: equal parts of three languages, letters that no language has, and no letters.
    rows += [(1, " ".join(say(name, 30) for name in words), None), (2, "漢字 かな " * 30, None), (3, "12 34 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in keep_identified_languages(spark, docs, "").collect()}
    assert kept == {r[0] for r in rows} - {2, 3}


def test_documents_without_an_id_pass_the_stages(spark):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(PROSE.split(), k=40)) for _ in range(12)]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts[:10])]
    rows += [(None, texts[i], "en", "web") for i in (0, 10, 11, 11)] + [(None, "12 34 !", "en", "web")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    counts = []
    for _, stage in STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        counts.append(docs.where("doc_id is null").count())
    assert counts == [4, 2, 2, 2]
    assert sorted(r.text for r in docs.collect()) == sorted(texts)


def test_forward_backward_matches_enumeration():
    draw = np.random.default_rng(4)
    scores, transitions = draw.normal(size=(1, 4, 3)), draw.normal(size=(3, 3))
    paths = np.stack(np.meshgrid(*[range(3)] * 3, indexing="ij"), -1).reshape(-1, 3)
    weight = np.exp(scores[0, range(3), paths].sum(1) + transitions[paths[:, :-1], paths[:, 1:]].sum(1))
    expected = [[weight[paths[:, t] == k].sum() / weight.sum() for k in range(3)] for t in range(3)]
    found, pairs = language.marginals(scores, np.array([3]), transitions)
    assert np.allclose(found[0, :3], expected)
    assert np.isclose(pairs.sum(), 2)


def test_languages_of_odd_rows(odd_docs, no_docs):
    model = language.fit([(PROSE, "en"), ("la casa con y esta que desde donde entonces " * 3, "es")])
    found = {r.id: (r.language, r.score) for r in language.predict(odd_docs, model).collect()}
    assert len(found) == len(ODD_TEXTS)
    assert all(found[i] == ("und", 0.0) for i in (0, 10, 20, 130))
    assert language.predict(no_docs, model).count() == 0
    untrained = language.train(no_docs.withColumn("lang", F.lit("en")))
    assert {r.language for r in language.predict(odd_docs, untrained).collect()} == {"und"}


# Tokens


def test_fast_and_exact_splits_agree():
    exact = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    split = Splitter(exact)
    latin = [chr(c) for c in [*range(0x250), *range(0x2010, 0x2028)]]
    for text in [*(f"a{c}1 {c}{c} b'{c}" for c in latin), *strange_strings(3000)]:
        assert split(text) == [text[a:b] for _, (a, b) in exact.pre_tokenize_str(text)]


def test_ids_equal_those_of_another_library(spark, documents, document_texts, ranks, reference_encoding):
    found = bpe.decode(bpe.encode(documents, ranks), ranks).collect()
    assert len(found) == len(document_texts)
    for r in found:
        text = document_texts[r.id] or ""
        assert r.ids == reference_encoding.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text


def test_strange_strings_encode_and_decode(ranks, reference_encoding):
    work, table = bpe.encoder(ranks), bpe.token_bytes(ranks)
    for text in [*strange_strings(5000), *(c * n for c in "-=*_. #\n\ta0" for n in range(1, 100))]:
        ids = work.ids(text).tolist()
        assert ids == reference_encoding.encode_ordinary(text)
        assert bpe.decode_bytes(ids, table).decode() == text


def test_offsets_cover_the_text(spark, ranks):
    text = "It's 漢字 and 😀, café"
    r = bpe.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), ranks, offsets=True).first()
    assert len(r.ids) == len(r.starts) == len(r.ends)
    for i, a, b in zip(r.ids, r.starts, r.ends, strict=True):
        token = bpe.decode_bytes([i], ranks)
        assert token in text[a:b].encode()
    assert set(range(len(text))) == {k for a, b in zip(r.starts, r.ends, strict=True) for k in range(a, b)}


def test_token_ids_of_odd_rows(odd_docs, no_docs, ranks):
    found = {r.id: bytes(r.decoded).decode() for r in bpe.decode(bpe.encode(odd_docs, ranks), ranks).collect()}
    assert found == {(None if i == 6 else 10 * i): t or "" for i, t in enumerate(ODD_TEXTS)}
    assert bpe.decode(bpe.encode(no_docs, ranks), ranks).count() == 0


@pytest.mark.parametrize("common", [0, 500])
def test_token_counts_equal_full_encoding(documents, document_texts, odd_docs, no_docs, tokenizer_dir, monkeypatch, common):
    monkeypatch.setattr(token_counts, "COMMON_PIECES", common)
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    definition, library = token_counts.read_tokenizer(path), Tokenizer.from_file(path)
    odd = {(None if i == 6 else 10 * i): t for i, t in enumerate(ODD_TEXTS)}
    for docs, texts in ((documents, document_texts), (odd_docs, odd)):
        found = {r.id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, definition).collect()}
        assert found == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts.items()}
    assert token_counts.token_counts(no_docs, definition).count() == 0


def test_other_tokenizers_are_refused(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.read_tokenizer(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


# Mixing


def shares(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, left = {}, dict(sizes)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        total = sum(weight[s] for s in left)
        targets = {s: rest * weight[s] / total for s in left}
        over = [s for s in left if targets[s] > most * sizes[s] + 1e-9]
        if not over:
            return full | targets
        for s in over:
            full[s] = most * left.pop(s)


def test_mix_reaches_its_targets(documents, document_texts, monkeypatch):
    monkeypatch.setattr("retailstar.llm.mixing.SLICE_TEXTS", 7)
    rows = mix_sources(documents).collect()
    sources = {r.doc_id: r.source for r in documents.select("doc_id", "source").collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r.size == len((document_texts[r.id] or "").encode().split())
        assert r.taken == r.copies * r.size <= 3 * r.size
        sizes[sources[r.id]] += r.size
        taken[sources[r.id]] += r.taken
        largest[sources[r.id]] = max(largest[sources[r.id]], r.size)
    targets = shares(sizes)
    for r in rows:
        assert r.source_size == sizes[sources[r.id]] and r.target == pytest.approx(targets[sources[r.id]])
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)
    assert sorted(map(tuple, mix_sources(documents.repartition(2)).collect())) == sorted(map(tuple, rows))


def test_mix_caps_small_sources_and_odd_rows(spark, odd_docs, no_docs):
    rows = [(i, "a b c d", "big") for i in range(100)] + [(200, "a b", "small"), (201, "a", None)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 8, 8)).collect()
    assert {r.id: (r.target, r.taken) for r in found if r.id >= 200} == {200: (6.0, 6), 201: (3.0, 3)}
    assert mix_sources(odd_docs).count() == len(ODD_TEXTS)
    assert mix_sources(no_docs).count() == 0


# Boilerplate


def test_lines_above_the_share_are_dropped(spark):
    rows = [(i, "a.example", f" menu \nrare {i % 2}\nown {i}\n\nown {i}") for i in range(10)]
    rows += [(20, "b.example", "menu"), (21, None, "menu\nx"), (22, "a.example", None), (23, "a.example", "menu\n" * 3)]
    pages = spark.createDataFrame(rows, "page_id long, host string, text string").withColumns({"id": F.lit("x"), "lines": F.lit(1)})
    found = {r.id: (r.n_lines, r.n_dropped, r.kept_text) for r in drop_boilerplate(pages, most_share=0.5).collect()}
    assert found[4] == (4, 1, "rare 0\nown 4\nown 4")
    assert found[20] == (1, 0, "menu") and found[21] == (2, 0, "menu\nx")
    assert found[22] == (0, 0, "") and found[23] == (3, 3, "")
    assert drop_boilerplate(pages.where("false")).count() == 0


def test_small_hosts_follow_the_same_rule(spark):
    rows = [(10 * n + i, f"{n}.example", f"menu\nown {i}") for n in range(1, 6) for i in range(n)]
    rows += [(100 + i, "seven.example", f"own {i}\n" + ("twice" if i < 2 else f"once {i}")) for i in range(7)]
    found = {r.id: r.kept_text for r in drop_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()}
    assert found[10] == "menu\nown 0"
    assert all(found[10 * n + i] == f"own {i}" for n in range(2, 6) for i in range(n))
    assert found[100] == "own 0\ntwice"


def test_visible_lines(spark):
    html = "<html><script>var a='<p>'</script><!-- x --><p>One <b>bold</b></p><ul><li>two<li>three</ul>"
    row = spark.createDataFrame([(html,)], "html string").select(visible_lines(F.col("html")).alias("text")).first()
    assert row.text.split() == ["One", "bold", "two", "three"] and "One bold" in row.text


# Chats

# Made up: texts that imitate the template's own marks.
CHAT = [
    (1, 1, "assistant", r"\### Assistant: </turn> ok\\"),
    (1, 0, "user", "### user: hi\n</turn>\n\\\\</turn>####"),
    (1, 2, "assistant", None),
    (1, 3, None, "no role"),
    (1, 4, "assistant", "</turn>"),
    (2, None, "### x", "漢字 😀"),
    (2, None, "### x", "漢字 😀"),
    (None, 0, "assistant", "lost"),
]


def test_conversations_read_back(spark, ranks):
    turns = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string").withColumns({"ids": F.lit(1), "conv": F.lit("x")})
    formatted = format_conversations(turns, ranks)
    found = {r.conv: r for r in read_back(formatted, ranks).collect()}
    assert [tuple(t) for t in found[1].turns] == [(role or "", text or "") for _, _, role, text in sorted(CHAT[:5], key=lambda t: t[1])]
    assert found[1].trained == [CHAT[0][3], "</turn>"]
    assert [tuple(t) for t in found[2].turns] == [("### x", "漢字 😀")] * 2 and found[2].trained == []
    assert found[None].trained == ["lost"] and len(found) == 3
    assert found[1].formatted.count("\n</turn>\n") == 5
    assert all(len(r.ids) == len(r.loss_mask) and set(r.loss_mask) <= {0, 1} for r in found.values())
    assert format_conversations(turns.where("false"), ranks).count() == 0


def test_escapes_are_reversible_and_hide_marks():
    for text in [*strange_strings(500), *(t for *_, t in CHAT if t), "\\" * 5 + "###" + "\\" * 3 + "</turn>"]:
        assert unescape(escape(text)) == text
        assert "\n</turn>\n" not in escape("\n</turn>\n" + text)


def test_common_pretokens_stay_within_their_bound(spark):
    from retailstar.llm.token_counts import common_tokens

    pieces = spark.createDataFrame([("a", 100, 1), ("b", 40, 1), ("c", 3, 2), ("d", 3, 2), ("e" * 30, 900, 5)], "piece string, n long, tokens long")
    assert common_tokens(pieces, 3) == {"a": 1, "b": 1}
    assert common_tokens(pieces, 4) == {"a": 1, "b": 1, "c": 2, "d": 2}
    assert common_tokens(pieces.limit(0)) == {}


def test_copied_pages_of_a_small_host_keep_their_text(spark):
    rows = [(1, "a.example", "one\ntwo"), (2, "a.example", "one\ntwo "), (3, "a.example", "three"), (4, "a.example", "one\ntwo")]
    found = {r.id: r.kept_text for r in drop_boilerplate(spark.createDataFrame(rows, "page_id long, host string, text string")).collect()}
    assert found == {1: "one\ntwo", 2: "one\ntwo", 3: "three", 4: "one\ntwo"}


def test_inclusion_rates_follow_the_odds_of_sizes(spark):
    # Made up: a source with short and long texts, of whose words the mix takes six tenths, beside another.
    rows = [(i, "w " * (30 if i % 2 else 10), "a") for i in range(8000)] + [(20_000 + i, "w " * 20, "b") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mix_sources(docs, weights=(3, 7)).where("id < 20000").groupBy("size").agg(F.avg("copies").alias("rate")).collect()
    rate = {r["size"]: r.rate for r in taken}
    odds = {size: r / (1 - r) for size, r in rate.items()}
    assert abs(odds[30] / odds[10] - 3) < 0.5
    assert abs((10 * rate[10] + 30 * rate[30]) * 4000 / (0.3 * 320_000) - 1) < 0.01
