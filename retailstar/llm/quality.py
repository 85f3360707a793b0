"""Quality rules: word statistics, and bands for how well a text compresses.

Text that compresses far better than prose repeats itself; text that hardly compresses is noise.
Both the whole text and every chunk of fixed size are compressed with Zstandard, and one bad chunk is
enough to reject a text, so a long text cannot hide a bad part behind good ones. Short texts compress less than long ones of the same kind,
so each length class has limits of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices
from retailstar.llm.words import split_words

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Bands:
    """Limits of compressed size over original size. ``by_length``: (bytes up to which a row holds,
    least ratio, greatest ratio), in ascending order; the last row holds for all longer texts.
    Prose lies between 0.35 and 0.6, higher when short; random letters and digits at 0.75 or more.
    ``bad_chunks``: share of chunks outside their limits beyond which a text is rejected."""

    by_length: tuple[tuple[float, float, float], ...] = (
        (256, 0.35, 0.95),
        (1024, 0.30, 0.80),
        (4096, 0.20, 0.68),
        (float("inf"), 0.12, 0.65),
    )
    chunk_bytes: int = 4096
    bad_chunks: float = 0.0
    level: int = 3

    def inside(self, size: int, compressed: int) -> bool:
        least, most = next((low, high) for upto, low, high in self.by_length if size <= upto)
        return least * size <= compressed <= most * size


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words covered by a run of ``width`` words that the text has twice or more."""
    if len(words) <= width:
        return 0
    numbers: dict[bytes, int] = {}
    one = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = one[: len(one) - width + 1]
    for k in range(1, width):
        # Renumbered at each step, so codes stay below the square of the text's length.
        runs = np.unique(runs * len(numbers) + one[k : len(one) - width + 1 + k], return_inverse=True)[1]
    again = (np.bincount(runs) > 1)[runs]
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k : len(words) - width + 1 + k] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def measure(text: str | None, bands: Bands, compressor: zstandard.ZstdCompressor) -> tuple:
    text = text or ""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    letters = b"".join(words)
    # Bytes 10xxxxxx continue a character.
    continued = int(((np.frombuffer(letters, np.uint8) & 0xC0) == 0x80).sum())
    whole = len(compressor.compress(raw))
    # The last chunk reaches back into the one before it, so that all are of one size.
    last = max(0, len(raw) - bands.chunk_bytes)
    chunks = [raw[min(i, last) : min(i, last) + bands.chunk_bytes] for i in range(0, len(raw), bands.chunk_bytes)]
    bad = sum(not bands.inside(len(c), len(compressor.compress(c))) for c in chunks) if len(chunks) > 1 else 0
    return (
        len(words),
        len(letters) - continued,
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        repeated_words(words),
        whole / len(raw) if raw else None,
        bad / len(chunks) if chunks else None,
        bool(raw) and bands.inside(len(raw), whole) and bad <= bands.bad_chunks * len(chunks),
    )


_COLUMNS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "ratio": pa.float64(),
    "bad_chunk_share": pa.float64(),
    "in_bands": pa.bool_(),
}


def quality_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    bands: Bands = Bands(),
    least_words: int = 50,
    most_repeated_percent: int = 50,
) -> DataFrame:
    """Statistics and verdict for every text, computed in one pass without a shuffle.

    Returns one row per input row: ``id``; ``n_words``; ``word_chars`` (characters in words);
    ``n_symbols``; ``n_dup_lines``; ``n_repeat_words`` (words in three-word runs that occur twice
    or more); ``ratio`` (compressed to original size) and ``bad_chunk_share``, null for an empty
    text; ``in_bands``; ``base_failed`` (too few words, or too many in repeated runs); and ``kept``,
    true if the text passes the base rules and the bands. A null text counts as empty and is not
    kept. Other columns of ``docs`` are ignored, whatever their names.
    """

    def rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=bands.level)
        for batch in slices(batches):
            rows = [measure(text, bands, compressor) for text in batch.column(1).to_pylist()]
            values = zip(*rows, strict=True) if rows else [[]] * len(_COLUMNS)
            arrays = [pa.array(v, t) for v, t in zip(values, _COLUMNS.values(), strict=True)]
            yield pa.record_batch([batch.column(0), *arrays], ["id", *_COLUMNS])

    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    measured = map_batches(
        texts,
        rules,
        "id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " ratio double, bad_chunk_share double, in_bands boolean",
    )
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("in_bands"))
