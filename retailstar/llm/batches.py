"""Steps of bounded memory through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Rows of a batch. Texts can be long, and an executor holds a whole batch of each task twice.
BATCH_ROWS = 1000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def slices(batches: Iterable[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in order, at most ``rows`` at a time and without a copy, so that a task holds the
    Python objects of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def map_batches(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """``rows.mapInArrow`` with batches of at most ``BATCH_ROWS`` rows.

    Spark reads the limit from the session when the plan runs, so it stays set there; a lower limit
    of the session is kept."""
    conf = rows.sparkSession.conf
    if not 0 < int(conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        conf.set(_BATCH_SETTING, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)
