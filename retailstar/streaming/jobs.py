"""Streaming jobs: raw sales ingestion, silver sales and competitor prices kept
current, the hourly sales mart kept current, and continuous quarantine of invalid
sales.

Every job takes the folder where new Parquet files of one source arrive, a checkpoint
folder for its progress, and where to keep its output; it processes the files that
are available (``trigger(availableNow=True)``) and returns the finished query. Run it
again later, with the same checkpoint, to pick up files that arrived meanwhile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from retailstar.config import DEFAULT_PARAMS, SOURCE_SCHEMAS, Params
from retailstar.incremental import upsert_fact_sales
from retailstar.plans import audits, upserts
from retailstar.plans.upserts import DEFAULT_SIZES, PartSizes
from retailstar.sources.raw import check_files
from retailstar.streaming.batch_log import append_batch, ensure_log, read_appended


def read_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``table`` under ``landing``, read with the documented schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)


def _run(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None], name: str) -> StreamingQuery:
    query = (
        stream.writeStream.queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


# ---------------------------------------------------------------- raw ingestion


def ingest_sales(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append newly arrived raw sales files to the raw sales table at ``table_path``,
    values unchanged and each row exactly once across stops and restarts. A batch
    holding a file without a documented column fails before anything is written."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        check_files(batch, "vendas")
        append_batch(batch, table_path, checkpoint, batch_id)

    ensure_log(spark, table_path)
    return _run(read_stream(spark, landing, "vendas", max_files_per_trigger), checkpoint, handle, "ingest_sales")


def ingested_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw sales table written by :func:`ingest_sales`."""
    return read_appended(spark, table_path, SOURCE_SCHEMAS["vendas"])


# ---------------------------------------------------------------- quarantine


def quarantine_sales(
    spark: SparkSession, landing: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append invalid raw sales, unchanged and with their first failed rule, to the
    quarantine table at ``table_path``, each exactly once across stops and restarts.
    Validity depends on the row alone, so the stream is stateless. A batch holding a
    file without a documented column fails before anything is written."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        check_files(batch, "vendas")
        append_batch(audits.rejected_sales(batch), table_path, checkpoint, batch_id)

    ensure_log(spark, table_path)
    return _run(read_stream(spark, landing, "vendas", max_files_per_trigger), checkpoint, handle, "quarantine_sales")


def quarantined_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The quarantine table written by :func:`quarantine_sales`."""
    return read_appended(spark, table_path, f"{SOURCE_SCHEMAS['vendas']}, reason STRING")


# ---------------------------------------------------------------- upserting streams


def _merge_arrivals(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    merge: Callable[[SparkSession, DataFrame], object],
    name: str,
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    """Merge every micro-batch of arriving files into stored tables.

    The stored tables know the current version of every key, so the stream itself keeps none: rows may be late by any
    time, and a batch costs the parts of the tables that hold its keys. A batch merged again after a stop changes
    nothing. A file without a documented column fails its batch, and every later run, until it is replaced."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        check_files(batch, table)
        merge(batch.sparkSession, batch)

    return _run(read_stream(spark, landing, table, max_files_per_trigger), checkpoint, handle, name)


def keep_silver_sales(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    namespace: str = "silver",
    name: str = "silver_vendas",
    params: Params = DEFAULT_PARAMS,
    sizes: PartSizes = DEFAULT_SIZES,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the silver sales ``namespace.name`` current from arriving raw sales files: one row per sale, its
    newest valid version."""

    def merge(session: SparkSession, batch: DataFrame) -> None:
        upserts.upsert_sales(session, batch, namespace, name, params, sizes)

    return _merge_arrivals(spark, landing, "vendas", checkpoint, merge, "silver_sales", max_files_per_trigger)


def keep_competitor_prices(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    namespace: str = "silver",
    name: str = "silver_preco_competidores",
    sizes: PartSizes = DEFAULT_SIZES,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the silver competitor prices ``namespace.name`` current from arriving observation files: the last valid
    observation per product, competitor and day."""

    def merge(session: SparkSession, batch: DataFrame) -> None:
        upserts.upsert_prices(session, batch, namespace, name, sizes)

    return _merge_arrivals(spark, landing, "preco_competidores", checkpoint, merge, "competitor_prices", max_files_per_trigger)


def keep_sales_by_hour(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    prefix: str = "",
    params: Params = DEFAULT_PARAMS,
    sizes: PartSizes = DEFAULT_SIZES,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the hourly sales mart current from arriving raw sales files, and with it the silver sales and the sales
    fact, from which it recomputes the hours that gained or lost a sale. ``prefix`` is put before the names of all
    namespaces. Don't run :func:`keep_silver_sales` on the same tables."""

    def merge(session: SparkSession, batch: DataFrame) -> None:
        upsert_fact_sales(session, batch, params, prefix, sizes)

    return _merge_arrivals(spark, landing, "vendas", checkpoint, merge, "sales_by_hour", max_files_per_trigger)
