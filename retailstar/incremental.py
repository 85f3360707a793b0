"""Bringing the published tables up to date from newly arrived raw rows.

A batch is added to the raw tables under its name, merged into the silver tables by key, and carried on from
there: dimensions and facts take over the parts that changed, the hourly mart recomputes the hours that gained or lost a
sale. Delivering a batch again replaces it, so after a stop the same call finishes the work.

Two marts and two small dimensions are derived from the published star schema again: any sale may move the rank of
every customer, and the others have few rows. They need no raw or silver rows to be read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_PARAMS, SOURCE_COLUMNS, Params
from retailstar.plans import marts, star, upserts
from retailstar.plans.upserts import DEFAULT_SIZES, PartSizes, sale_part, stored_table
from retailstar.refresh import BRONZE_VIEWS, DEFAULT_THREADS, GOLD_TABLES, MART_TABLES, SILVER_TABLES, bronze_select_sql, store_tags
from retailstar.sources.catalog import publish_table, publish_view
from retailstar.sources.parts import (
    PART,
    current_version,
    ensure_parts,
    publish_version,
    read_parts,
    touched_parts,
    write_parts,
)

HOUR = ["data_venda", "hora_venda"]


def carry_parts(spark: SparkSession, source: str, target: str, part: Column, parts: list[str], build: Callable[[DataFrame], DataFrame]) -> str:
    """A new version of ``target`` whose given parts are built from the same parts of ``source``; all of them if there is
    no target yet. It is not published."""
    version = current_version(spark, *source.split("."))
    before = ensure_parts(spark, *target.split("."), part)
    if before and not parts:
        return before
    wanted = parts if before else touched_parts(spark.table(version))
    return write_parts(build(read_parts(spark, version, wanted)).withColumn(PART, part), *target.split("."), wanted)


def refresh_hours(spark: SparkSession, fact: DataFrame, hours: DataFrame, namespace: str, name: str) -> DataFrame:
    """Recompute the given hours (``data_venda``, ``hora_venda``) of the hourly mart from ``fact``. Hours without sales lose their row.

    The hours are bounded by the calendar. Their dates reach the scan of the fact as a filter, and its parts follow the order of sales, so
    that files without any of these dates are skipped."""
    touched, mart = hours.distinct().collect(), stored_table(spark, namespace, name)
    if mart is not None and not touched:
        return mart
    dates = sorted({r[0] for r in touched})
    wanted = F.broadcast(spark.createDataFrame(touched, "data_venda DATE, hora_venda INT"))
    fresh = marts.sales_by_hour(fact.where(F.col("data_venda").isin(dates)).join(wanted, HOUR, "left_semi"))
    if mart is not None:
        fresh = fresh.unionByName(mart.join(wanted, HOUR, "left_anti"))
    return publish_table(fresh, namespace, name)


def hour_digests(fact: DataFrame) -> DataFrame:
    """A digest of the sales of every hour: ``data_venda``, ``hora_venda`` and ``digest``. Tasks combine it before the shuffle."""
    row = F.xxhash64(*fact.columns, *(F.isnull(c) for c in fact.columns))
    return fact.groupBy(*HOUR).agg(F.struct(F.count(F.lit(1)).alias("sales"), F.bit_xor(row).alias("rows")).alias("digest"))


def changed_hours(before: DataFrame, after: DataFrame) -> DataFrame:
    """Hours whose sales differ between two versions of the sales fact, or of the same parts of it. A difference is missed with a
    probability of 2 to the power of -64."""
    same = (F.count(F.lit(1)) == 2) & (F.count_distinct("digest") == 1)
    versions = hour_digests(before).unionByName(hour_digests(after))
    return versions.groupBy(*HOUR).agg(same.alias("same")).where("not same").select(*HOUR)


def refresh_fact_sales(spark: SparkSession, touched: list[str], prefix: str = "", sizes: PartSizes = DEFAULT_SIZES) -> DataFrame:
    """Bring the sales fact and the hourly mart up to date after a batch of raw sales was merged into the silver
    sales, where it touched the given parts.

    The hours that gained or lost a sale are known from the fact as it was. It is therefore replaced last: if a run stops before, the
    next one with this batch finds the same hours."""
    fact, part = f"{prefix}gold.gold_fct_vendas", sale_part(sizes)
    after = carry_parts(spark, f"{prefix}silver.silver_vendas", fact, part, touched, star.fact_sales)
    before = current_version(spark, *fact.split("."))
    if before is None:
        hours = spark.table(after).select(*HOUR)
    else:
        hours = changed_hours(read_parts(spark, before, touched), read_parts(spark, after, touched))
    refresh_hours(spark, spark.table(after), hours, f"{prefix}gold_sales", "gold_sales_vendas_temporais")
    return publish_version(spark, *fact.split("."), after)


def upsert_fact_sales(
    spark: SparkSession, vendas: DataFrame, params: Params = DEFAULT_PARAMS, prefix: str = "", sizes: PartSizes = DEFAULT_SIZES
) -> DataFrame:
    """Merge a batch of raw sales into the silver sales, the sales fact and the hourly mart; returns the fact.

    An edited sale leaves its old hour, and an hour without sales vanishes. Merging a batch again changes nothing."""
    touched = upserts.upsert_sales(spark, vendas, f"{prefix}silver", "silver_vendas", params, sizes)
    return refresh_fact_sales(spark, touched, prefix, sizes)


def add_to_raw(spark: SparkSession, rows: DataFrame, name: str, batch: str, prefix: str = "") -> DataFrame:
    """Add a batch to a raw table, or replace it if it was delivered before; returns its stored rows."""
    table = (f"{prefix}raw", name)
    before = ensure_parts(spark, *table, F.lit("loaded"))
    rows = rows.select(*SOURCE_COLUMNS[name]).withColumn(PART, F.lit(batch))
    found = touched_parts(rows)
    if found or before is None:
        publish_version(spark, *table, write_parts(rows, *table, found))
    return read_parts(spark, current_version(spark, *table), [batch])


def incremental_refresh(
    spark: SparkSession,
    batch: str,
    sources: Mapping[str, DataFrame],
    params: Params = DEFAULT_PARAMS,
    prefix: str = "",
    sizes: PartSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Add new raw rows of the four sources and bring every published table up to date.

    ``batch`` names the delivery by letters, digits, ``.``, ``-`` and ``_``. The same name again replaces that delivery's rows, other
    deliveries may hold equal rows. The result does not depend on how rows are dealt into batches or on
    their order. ``prefix`` is put before the names of all namespaces. Works on tables of a full refresh, too.
    Returns :func:`table_totals`."""
    pool = ThreadPoolExecutor(DEFAULT_THREADS)
    tasks = {name: pool.submit(add_to_raw, spark, rows, name, batch, prefix) for name, rows in sources.items()}
    raw = {name: task.result() for name, task in tasks.items()}
    for name, view in BRONZE_VIEWS.items():
        publish_view(spark, f"{prefix}bronze", view, bronze_select_sql(name, f"`{prefix}raw`.`{name}`"))

    silver_space, gold = f"{prefix}silver", f"{prefix}gold"
    merges = {
        "vendas": pool.submit(upserts.upsert_sales, spark, raw["vendas"], silver_space, params=params, sizes=sizes),
        "clientes": pool.submit(upserts.upsert_customers, spark, raw["clientes"], silver_space, sizes=sizes),
        "produtos": pool.submit(
            upserts.upsert_products, spark, raw["produtos"], raw["vendas"], raw["preco_competidores"], silver_space, params=params, sizes=sizes
        ),
        "precos": pool.submit(upserts.upsert_prices, spark, raw["preco_competidores"], silver_space, sizes=sizes),
    }
    touched = {name: task.result() for name, task in merges.items()}

    def carry(source: str, target: str, part: Column, parts: list[str], build: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return publish_version(spark, gold, target, carry_parts(spark, f"{silver_space}.{source}", f"{gold}.{target}", part, parts, build))

    customer, product = upserts.hash_part("id_cliente", sizes.others), upserts.hash_part("id_produto", sizes.others)
    facts = [
        pool.submit(refresh_fact_sales, spark, touched["vendas"], prefix, sizes),
        pool.submit(carry, "silver_preco_competidores", "gold_fct_precos_competidores", upserts.price_part(sizes), touched["precos"], star.fact_competitor_prices),
        pool.submit(carry, "silver_clientes", "gold_dim_clientes", customer, touched["clientes"], star.dim_customers),
        pool.submit(carry, "silver_produtos", "gold_dim_produtos", product, touched["produtos"], star.dim_products),
    ]
    sales, prices, customers, products = (task.result() for task in facts)
    observed = stored_table(spark, silver_space, "silver_preco_competidores")
    sold = stored_table(spark, f"{prefix}gold_sales", "gold_sales_vendas_temporais").select(F.col("data_venda").alias("data_da_venda"))
    derived = [
        (star.dim_dates(sold, observed), gold, "gold_dim_datas"),
        (star.dim_competitors(observed), gold, "gold_dim_concorrentes"),
        (marts.price_competitiveness(products, prices, sales), f"{prefix}gold_pricing", "gold_pricing_precos_competitividade"),
    ]
    tasks = [pool.submit(publish_table, *table) for table in derived]
    publish_table(marts.customer_segments(sales, customers, params), f"{prefix}gold_cs", "gold_customer_success_clientes_segmentacao")
    for task in tasks:
        task.result()
    pool.shutdown()
    store_tags(spark, prefix)
    return table_totals(spark, prefix)


def table_totals(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Rows and revenue of every published table: ``table_name``, ``layer``, ``rows`` and ``receita_total``, NULL where a table has no such column."""
    tables = [("bronze", "bronze", view) for view in BRONZE_VIEWS.values()] + [t[:3] for t in SILVER_TABLES + GOLD_TABLES + MART_TABLES]
    totals = []
    for layer, namespace, name in tables:
        table = stored_table(spark, f"{prefix}{namespace}", name)
        revenue = F.coalesce(F.sum("receita_total"), F.lit(0)) if "receita_total" in table.columns else F.lit(None)
        totals.append(
            table.agg(F.count(F.lit(1)).alias("rows"), revenue.cast("decimal(38,2)").alias("receita_total")).select(
                F.lit(name).alias("table_name"), F.lit(layer).alias("layer"), "rows", "receita_total"
            )
        )
    return reduce(DataFrame.unionByName, totals)
