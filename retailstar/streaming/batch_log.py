"""Exactly-once appends from ``foreachBatch``.

Spark re-runs the last micro-batch after a restart with the same id and the same
files. Each batch is written to its own attempt folder and then recorded in a commit
log (an append-only Parquet dataset of ``stream, batch_id, attempt``); a batch that the
same stream has committed is skipped. Batch ids restart at 0 with every new checkpoint,
so a stream is known by the id that Spark keeps in its checkpoint. Readers keep only committed attempts, so a batch interrupted half-way
is never visible and a replayed batch is never counted twice. Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"
LOG_SCHEMA = "stream STRING, batch_id BIGINT, attempt STRING"
DATA = "data"


def _commits(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{table_path}/{COMMITS}")
    except AnalysisException:
        return None


def ensure_log(spark: SparkSession, table_path: str) -> None:
    """Make sure the commit log exists: appending an empty batch adds no commit and
    leaves existing ones untouched."""
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_path}/{COMMITS}")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id of the stream that keeps its progress in ``checkpoint``."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]


def is_committed(spark: SparkSession, table_path: str, stream: str, batch_id: int) -> bool:
    commits = _commits(spark, table_path)
    same = (F.col("stream") == F.lit(stream)) & (F.col("batch_id") == F.lit(batch_id))
    return commits is not None and not commits.where(same).isEmpty()


def append_batch(df: DataFrame, table_path: str, checkpoint: str, batch_id: int) -> bool:
    """Append ``df`` as micro-batch ``batch_id`` of the stream with this ``checkpoint``,
    unless that batch is already committed; returns whether rows were written."""
    spark = df.sparkSession
    stream = stream_id(spark, checkpoint)
    if is_committed(spark, table_path, stream, batch_id):
        return False
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{table_path}/{DATA}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(stream, batch_id, attempt)], LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).parquet(f"{table_path}/{COMMITS}")
    return True


def read_appended(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The committed rows of a batch-logged table (empty when nothing is committed)."""
    commits = _commits(spark, table_path)
    if commits is None or commits.isEmpty():
        return spark.createDataFrame([], schema)
    data = spark.read.schema(f"{schema}, batch_id BIGINT, attempt STRING").parquet(f"{table_path}/{DATA}")
    columns = [c for c in data.columns if c not in ("batch_id", "attempt")]
    return data.join(commits, ["batch_id", "attempt"], "left_semi").select(*columns)
