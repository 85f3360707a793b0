"""Token counts of whole texts without encoding them.

No token of a byte-level tokenizer crosses a pre-token, so a text has as many tokens as its
pre-tokens together. Each distinct pre-token of the corpus is encoded once, and its count joined to
the texts' pre-token frequencies. The most frequent pre-tokens make up most of every text; their
counts are sent to all tasks as a table of fixed size, and are summed where the text is read. Only
the rare rest is shuffled to be joined.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from retailstar.llm.batches import map_batches, slices
from retailstar.llm.components import stored
from retailstar.llm.pretokens import Splitter

#: Pre-tokens whose counts every task gets, and the longest of them in characters.
COMMON_PIECES = 50_000
COMMON_LENGTH = 24
#: Distinct pre-tokens that a task gathers before it passes their frequencies on.
_GATHERED_PIECES = 50_000


def read_tokenizer(path: str) -> str:
    """Definition of a byte-level tokenizer, checked to encode pre-tokens one by one."""
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    split = parts.get("pre_tokenizer") or {}
    if parts.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
        raise ValueError(f"{path} is not a byte-level tokenizer without normaliser and prefix space")
    return definition


@cache
def _tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for each worker process: building one takes far more memory than keeping it."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def _splitter(definition: str) -> Splitter:
    added = tuple(t.content for t in _tokenizer(definition).get_added_tokens_decoder().values())
    return Splitter(pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True), whole=added)


def piece_frequencies(texts: DataFrame, definition: str) -> DataFrame:
    """Every distinct pre-token of the corpus and how often it occurs: (piece, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, found = _splitter(definition), Counter()

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["piece", "n"])

        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                found.update(split(text))
                if len(found) >= _GATHERED_PIECES:
                    yield out()
                    found.clear()
        yield out()

    return map_batches(texts.select("text"), count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def piece_tokens(pieces: DataFrame, definition: str) -> DataFrame:
    """Add ``tokens``, the number of tokens of each pre-token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in slices(batches):
            found = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield batch.append_column("tokens", pa.array([len(x.ids) for x in found], pa.int64()))

    return map_batches(pieces, count, "piece string, n long, tokens long")


def common_tokens(vocabulary: DataFrame, most: int = COMMON_PIECES) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens, at most ``most`` of them.

    Pre-tokens are first counted by level of frequency (eight levels for each doubling), so only those
    of the levels that fit are gathered; a top list would bring candidates from every partition."""
    short = vocabulary.where(F.length("piece") <= COMMON_LENGTH).withColumn("level", F.floor(8 * F.log2("n")))
    least, total = None, 0
    for row in short.groupBy("level").count().orderBy(F.desc("level")).collect():  # a few hundred rows
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    if least is None:
        return {}
    return {row.piece: row.tokens for row in short.where(F.col("level") >= least).select("piece", "tokens").collect()}


def token_counts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Number of tokens of every whole text, without special tokens at its ends.

    Special strings inside a text count as the tokenizer takes them by default, as one token.
    Returns one row per distinct id: ``id``, ``n_bytes`` (UTF-8) and ``n_tokens``; rows that share an
    id (or have none) are summed. Null and empty texts have 0 of both. Other columns of ``docs`` are
    ignored, whatever their names.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    vocabulary = stored(piece_tokens(piece_frequencies(texts, definition), definition), "pieces")
    shared = docs.sparkSession.sparkContext.broadcast(common_tokens(vocabulary))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, known = _splitter(definition), shared.value
        for batch in slices(batches):
            ids, sizes, pieces, counts = [], [], [], []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = split(text)
                tokens = [known.get(p, 0) for p in found]
                rare = Counter(p for p, t in zip(found, tokens, strict=True) if not t)
                ids += [i] * (len(rare) + 1)
                sizes += [len((text or "").encode()), *[0] * len(rare)]
                pieces += [None, *rare]
                counts += [sum(tokens), *rare.values()]
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(pieces, pa.string()), pa.array(counts, pa.int64())],
                ["id", "bytes", "piece", "count"],
            )

    rows = map_batches(texts, frequencies, "id long, bytes long, piece string, count long")
    # Rows without a piece carry what is summed already; they match nothing and count once.
    return (
        rows.join(vocabulary.select("piece", "tokens"), "piece", "left")
        .groupBy("id")
        .agg(F.sum("bytes").alias("n_bytes"), F.sum(F.col("count") * F.coalesce("tokens", F.lit(1))).alias("n_tokens"))
    )
