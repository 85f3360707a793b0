"""Incremental maintenance of the silver tables: merge a batch of raw rows into the
stored table by key, with the same cleaning, validation and version rules as a full
build, so that merging every batch in turn equals one build over all rows.

The stored tables are cut into parts by key (see :mod:`retailstar.sources.parts`). A merge reads
and writes the parts that hold keys of the batch; all others keep their files. Sale ids are given out in
order and observations are cut by date, so new ones lie in few parts. Readers never see a half-merged table.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_PARAMS, Params
from retailstar.operators.merge import merge_latest, part_rows
from retailstar.plans import silver
from retailstar.sources.parts import (
    PART,
    counted_parts,
    ensure_parts,
    hash_part,
    publish_version,
    range_part,
    read_parts,
    write_parts,
)


@dataclass(frozen=True)
class PartSizes:
    """How tables are cut. Keep the values of a stored table for as long as it is merged into.

    Parts of a gigabyte or so rewrite little without making very many files."""

    sale_ids: int = 5_000_000
    price_days: int = 30
    others: int = 16


DEFAULT_SIZES = PartSizes()
#: Merges stored and incoming rows, given the number of both in every part.
Merge = Callable[[DataFrame | None, DataFrame, Mapping[str, int] | None], DataFrame]


def stored_table(spark: SparkSession, namespace: str, name: str) -> DataFrame | None:
    """The current version of a stored table, or None. The table is refreshed first:
    another session (a stream's micro-batch runs in a cloned one) may have switched it
    to a new version since this session last read it."""
    fq = f"{namespace}.{name}"
    if not spark.catalog.tableExists(fq):
        return None
    spark.catalog.refreshTable(fq)
    return spark.table(fq)


def _merge(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None = None,
    derived: Mapping[str, Column] | None = None,
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """:func:`merge_latest`, by part if the rows have one. Only ``columns`` are shuffled; ``derived`` ones follow from them."""
    part = PART if PART in incoming.columns else None
    wanted = [*(columns or (c for c in incoming.columns if c != PART)), *([part] if part else [])]
    merged = merge_latest(stored.select(*wanted) if stored is not None else None, incoming.select(*wanted), keys, order, part, counts)
    return merged.withColumns(dict(derived or {})).select(*incoming.columns)


def merge_sales(stored: DataFrame | None, incoming: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Newest valid version per sale id."""
    columns = ["id_venda", *silver.SALE_VERSION_ORDER, "faixa_preco", silver.AUDIT]
    return _merge(stored, incoming, ["id_venda"], silver.SALE_VERSION_ORDER, columns, silver.sale_parts(), counts)


def merge_customers(stored: DataFrame | None, incoming: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Latest registration per customer."""
    return _merge(stored, incoming, ["id_cliente"], silver.CUSTOMER_VERSION_ORDER, counts=counts)


def merge_products(stored: DataFrame | None, incoming: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Catalog rows replace older catalog rows and placeholders; a placeholder never
    replaces a catalog row."""
    catalogued = (F.col("status_cadastro") == "CADASTRADO").alias("_catalogued")

    def flag(df: DataFrame) -> DataFrame:
        return df.select("*", catalogued)

    order = ["_catalogued", *silver.PRODUCT_VERSION_ORDER, "faixa_preco", "status_cadastro"]
    merged = _merge(flag(stored) if stored is not None else None, flag(incoming), ["id_produto"], order, counts=counts)
    return merged.drop("_catalogued")


def merge_prices(stored: DataFrame | None, incoming: DataFrame, counts: Mapping[str, int] | None = None) -> DataFrame:
    """Last valid observation per product, competitor and day (the silver key)."""
    name = F.lower("nome_concorrente").alias("_name_key")
    columns = ["id_produto", "_name_key", "data_da_coleta", "data_coleta", "preco_concorrente", "nome_concorrente", silver.AUDIT]
    key = silver.silver_price_key(F.col("id_produto"), F.col("nome_concorrente"), F.col("data_da_coleta"))
    merged = _merge(
        stored.select("*", name) if stored is not None else None,
        incoming.select("*", name),
        columns[:3],
        columns[3:6],
        columns,
        {"preco_competidor_key": key},
        counts,
    )
    return merged.drop("_name_key")


def merge_into(incoming: DataFrame, namespace: str, name: str, part: Column, merge: Merge) -> list[str]:
    """Merge ``incoming`` into the stored table and publish the result; returns the parts that it touched.

    ``incoming`` may hold several versions of a key. It is computed twice, first to count the rows of its parts."""
    spark = incoming.sparkSession
    incoming = incoming.withColumn(PART, part)
    before = ensure_parts(spark, namespace, name, part)
    counts = Counter(counted_parts(incoming))
    touched = sorted(counts)
    if touched or before is None:
        stored = read_parts(spark, before, touched)
        if stored is not None:
            counts += part_rows(spark.table(before).where(F.col(PART).isin(touched)), PART)
            stored = stored.withColumn(PART, part)
        merged = merge(stored, incoming, counts)
        publish_version(spark, namespace, name, write_parts(merged, namespace, name, touched))
    return touched


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def upsert_sales(spark: SparkSession, vendas: DataFrame, namespace: str = "silver", name: str = "silver_vendas",
                 params: Params = DEFAULT_PARAMS, sizes: PartSizes = DEFAULT_SIZES) -> list[str]:
    """Merge a batch of raw sales into ``namespace.name``; returns the parts that it touched."""
    incoming = silver.enrich_sales(silver.valid_sales(vendas), params, silver.audit_time(_now()))
    return merge_into(incoming, namespace, name, sale_part(sizes), merge_sales)


def upsert_customers(spark: SparkSession, clientes: DataFrame, namespace: str = "silver", name: str = "silver_clientes",
                     sizes: PartSizes = DEFAULT_SIZES) -> list[str]:
    incoming = silver.customer_rows(silver.typed_customers(clientes), _now())
    return merge_into(incoming, namespace, name, hash_part("id_cliente", sizes.others), merge_customers)


def upsert_products(spark: SparkSession, produtos: DataFrame, vendas: DataFrame, precos: DataFrame,
                    namespace: str = "silver", name: str = "silver_produtos",
                    params: Params = DEFAULT_PARAMS, sizes: PartSizes = DEFAULT_SIZES) -> list[str]:
    incoming = silver.silver_products(produtos, vendas, precos, params, _now())
    return merge_into(incoming, namespace, name, hash_part("id_produto", sizes.others), merge_products)


def upsert_prices(spark: SparkSession, precos: DataFrame, namespace: str = "silver", name: str = "silver_preco_competidores",
                  sizes: PartSizes = DEFAULT_SIZES) -> list[str]:
    incoming = silver.price_rows(silver.valid_prices(precos), _now())
    return merge_into(incoming, namespace, name, price_part(sizes), merge_prices)


def sale_part(sizes: PartSizes = DEFAULT_SIZES) -> Column:
    return range_part("id_venda", sizes.sale_ids, sizes.others)


def price_part(sizes: PartSizes = DEFAULT_SIZES) -> Column:
    """By day, which is part of an observation's key."""
    return F.floor(F.unix_date("data_da_coleta") / sizes.price_days).cast("string")
