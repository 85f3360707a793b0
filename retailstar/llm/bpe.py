"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a file of ranks: each line holds a token's bytes in base 64 and its id. A
tokenizer is built from it once, on the driver, and sent to the tasks as text, so executors do not
need the file. Byte-level tokenizers write every byte as a printable character; encoding maps bytes
to characters, decoding maps the characters of all tokens back and joins the bytes before reading
them as UTF-8, so characters split between tokens come out whole.

Tasks encode each distinct pre-token once and remember its ids, which gives the same ids as encoding
the text in one go, since no token crosses a pre-token.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from retailstar.llm.batches import map_batches, slices
from retailstar.llm.pretokens import SPLIT_PATTERN, Splitter

_REMEMBERED_PIECES = 300_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable in Latin-1, else one of the
    characters from 256 on, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer as text, and its split pattern."""

    definition: str
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Tokens merge in the order of their ids; any two neighbours that together are a token
        may merge."""
        shown = byte_characters()

        def characters(token: bytes) -> str:
            return "".join(map(shown.__getitem__, token))

        merges = []
        for token in sorted(ranks, key=ranks.__getitem__):
            cuts = ((token[:i], token[i:]) for i in range(1, len(token)))
            halves = sorted((ranks[a], ranks[b], a, b) for a, b in cuts if a in ranks and b in ranks)
            merges += [(characters(a), characters(b)) for _, _, a, b in halves]
        vocabulary = {characters(token): i for token, i in ranks.items()}
        tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        return cls(tokenizer.to_str(), pattern)

    @classmethod
    def read(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Read a rank file from any path that Spark reads; without a scheme, a local one."""
        return cls.from_ranks(read_ranks(spark, path), pattern)


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    if "://" in path:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]  # a vocabulary, not data
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PieceIds(dict):
    """Ids of the pre-tokens seen so far in this process, as the bytes of 32-bit numbers; forgets them
    all when it is full."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        value = self[piece] = np.array(ids, np.int32).tobytes()
        return value


class Encoder:
    """Encodes texts in a task."""

    def __init__(self, bpe: ByteBpe):
        self._tokenizer = Tokenizer.from_str(bpe.definition)
        self._split = Splitter(pre_tokenizers.Split(Regex(bpe.pattern), "isolated"), bpe.pattern)
        self._known = PieceIds(self._tokenizer)

    def ids(self, text: str | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._known.__getitem__, self._split(text))), np.int32)

    def offsets(self, text: str | None) -> np.ndarray:
        """First and last character (end exclusive) that each token has a part of."""
        pieces, spans, start = self._split(text), [], 0
        for piece, found in zip(pieces, self._tokenizer.encode_batch(pieces, add_special_tokens=False), strict=True):
            spans += [(start + a, start + b) for a, b in found.offsets]
            start += len(piece)
        return np.array(spans, np.int32).reshape(-1, 2)


@cache
def encoder(bpe: ByteBpe) -> Encoder:
    """One encoder for each worker process and tokenizer."""
    return Encoder(bpe)


@cache
def token_bytes(bpe: ByteBpe) -> list[bytes]:
    """The bytes of every token, by id."""
    back = {c: b for b, c in byte_characters().items()}
    tokenizer = Tokenizer.from_str(bpe.definition)
    table = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = bytes(map(back.__getitem__, token))
    return table


def decode_bytes(ids: list[int], table: list[bytes] | ByteBpe) -> bytes:
    """The joined bytes of tokens. ``table`` comes from :func:`token_bytes`, which is to be called once per task:
    finding it compares whole vocabularies. For a few tokens a tokenizer may stand in its place."""
    if isinstance(table, ByteBpe):
        table = token_bytes(table)
    return b"".join(map(table.__getitem__, ids))


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32)))


def encode(docs: DataFrame, bpe: ByteBpe, id_column: str = "doc_id", text_column: str = "text", offsets: bool = False) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns one row per input row: ``id`` and ``ids``; with ``offsets`` also ``starts`` and ``ends``,
    the characters that each token covers (tokens of a split character all cover it). A null text
    counts as empty and has no ids. Other columns of ``docs`` are ignored, whatever their names.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = encoder(bpe)
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            columns = {"id": batch.column(0), "ids": _lists([work.ids(t) for t in texts])}
            if offsets:
                spans = [work.offsets(t) for t in texts]
                columns |= {"starts": _lists([s[:, 0] for s in spans]), "ends": _lists([s[:, 1] for s in spans])}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "id long, ids array<int>" + ", starts array<int>, ends array<int>" * offsets
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return map_batches(texts, encoded, schema)


def decode(encoded: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Add to rows of ``id`` and ``ids`` the ``decoded`` bytes. Cast them to a string for the text;
    null ids decode to nothing, and an id outside the vocabulary fails the job."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(bpe)
        for batch in slices(batches):
            ids = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
            values, ends = ids.values.to_numpy(), ids.offsets.to_pylist()
            texts = [decode_bytes(values[a:b].tolist(), table) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["id", "ids", "decoded"])

    return map_batches(encoded.select("id", "ids"), decoded, "id long, ids array<int>, decoded binary")
