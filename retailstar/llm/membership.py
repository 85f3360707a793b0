"""A compact test for ids that a join would drop anyway, applied before any row is shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the table: 8 MB, whatever the number of ids.
TABLE_BITS = 1 << 26


def place(id_column: str) -> Column:
    """The bit that stands for an id."""
    return F.pmod(F.xxhash64(id_column), F.lit(TABLE_BITS)).cast("long")


def bit_table(ids: DataFrame, id_column: str = "id") -> np.ndarray:
    """Bits of all ids in ``ids``, packed into 64-bit numbers.

    An id whose bit is not set is not among them; one whose bit is set may be. The more ids, the
    more others pass, so results must still be joined with ``ids``.
    """
    at = place(id_column)
    words = ids.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))).alias("bits")
    )
    found = words.toPandas()  # at most TABLE_BITS / 64 rows
    table = np.zeros(TABLE_BITS // 64, np.int64)
    table[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table


def is_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (table[places >> 6] >> (places & 63)) & 1 == 1
