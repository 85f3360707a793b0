"""Jobs: each builds one published table or report from a folder of raw source tables.

Every job takes ``(spark, root)``, where ``root`` holds ``vendas``, ``clientes``,
``produtos`` and ``preco_competidores`` as Parquet, and returns a DataFrame. Jobs that
own a published table write it to its catalog namespace (replacing the previous
version atomically) and return the published table. Jobs whose result depends on price
bands, customer segments or the segments' cutoff date also take them as ``params``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailstar.config import DEFAULT_PARAMS, Params
from retailstar.layers import Layers
from retailstar.plans import approx, audits, baskets, competitors, forecast, history, market, marts, reports, silver
from retailstar.refresh import (
    BRONZE_VIEWS,
    GOLD_TABLES,
    MART_TABLES,
    bronze_select_sql,
    extract_load,
    load_mixed_types,
    published,
    run_gold_data_tests,
    run_silver_data_tests,
)
from retailstar.refresh import full_refresh as _full_refresh
from retailstar.sources.catalog import publish_table, publish_view, register_table
from retailstar.sources.database import export_tables
from retailstar.sources.object_store import ObjectStore
from retailstar.sources.object_store import extract_from_object_store as _extract_from_object_store
from retailstar.sources.raw import read_source, read_sources, source_path

# ---------------------------------------------------------------- bronze


def publish_bronze_view(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Register the source files as ``landing.<table>`` (no copy) and expose
    ``bronze.bronze_<table>`` as a view of its documented columns."""
    read_source(spark, root, table)  # resolves the source; the error names the table
    register_table(spark, "landing", table, source_path(root, table))
    return publish_view(spark, "bronze", BRONZE_VIEWS[table], bronze_select_sql(table, f"landing.`{table}`"))


def bronze_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales as a view of the seven documented columns, values untouched."""
    return publish_bronze_view(spark, root, "vendas")


def bronze_customers(spark: SparkSession, root: str) -> DataFrame:
    """Raw customers as a view of the five documented columns, values untouched."""
    return publish_bronze_view(spark, root, "clientes")


def bronze_products(spark: SparkSession, root: str) -> DataFrame:
    """Raw product catalog as a view of the six documented columns, values untouched."""
    return publish_bronze_view(spark, root, "produtos")


def bronze_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw competitor observations as a view of the four documented columns."""
    return publish_bronze_view(spark, root, "preco_competidores")


# ---------------------------------------------------------------- silver


def silver_sales(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Cleaned, validated, deduplicated sales, published as ``silver.silver_vendas``."""
    return publish_table(Layers(spark, root, params).silver_vendas, "silver", "silver_vendas")


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Current cleaned customers, published as ``silver.silver_clientes``."""
    return publish_table(Layers(spark, root).silver_clientes, "silver", "silver_clientes")


def silver_products(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Current catalog plus placeholders, published as ``silver.silver_produtos``."""
    return publish_table(Layers(spark, root, params).silver_produtos, "silver", "silver_produtos")


def silver_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Last valid price per product, competitor and day, published as
    ``silver.silver_preco_competidores``."""
    return publish_table(Layers(spark, root).silver_preco_competidores, "silver", "silver_preco_competidores")


# ---------------------------------------------------------------- star schema


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension, published as ``gold.gold_dim_clientes``."""
    return publish_table(Layers(spark, root).dim_clientes, "gold", "gold_dim_clientes")


def dim_products(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Product dimension (catalogued and inferred), published as ``gold.gold_dim_produtos``."""
    return publish_table(Layers(spark, root, params).dim_produtos, "gold", "gold_dim_produtos")


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar of every sale and observation date, published as ``gold.gold_dim_datas``."""
    return publish_table(Layers(spark, root).dim_datas, "gold", "gold_dim_datas")


def dim_competitors(spark: SparkSession, root: str) -> DataFrame:
    """Competitor dimension with hashed keys, published as ``gold.gold_dim_concorrentes``."""
    return publish_table(Layers(spark, root).dim_concorrentes, "gold", "gold_dim_concorrentes")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact keyed by day, published as ``gold.gold_fct_vendas``."""
    return publish_table(Layers(spark, root).fct_vendas, "gold", "gold_fct_vendas")


def fact_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Price observations keyed to the competitor dimension, published as
    ``gold.gold_fct_precos_competidores``."""
    return publish_table(Layers(spark, root).fct_precos, "gold", "gold_fct_precos_competidores")


# ---------------------------------------------------------------- marts


def sales_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales mart, published as ``gold_sales.gold_sales_vendas_temporais``."""
    return publish_table(Layers(spark, root).vendas_temporais, "gold_sales", "gold_sales_vendas_temporais")


def customer_segments(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Customer mart, published as ``gold_cs.gold_customer_success_clientes_segmentacao``."""
    return publish_table(
        Layers(spark, root, params).clientes_segmentacao, "gold_cs", "gold_customer_success_clientes_segmentacao"
    )


def customer_segments_as_of(
    spark: SparkSession, root: str, cutoff: dt.date = dt.date(2024, 12, 31), params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Customer mart from sales on or before ``cutoff``; names stay current."""
    layers = Layers(spark, root, params)
    return marts.customer_segments(layers.fct_vendas, layers.dim_clientes, layers.params, cutoff=cutoff)


def price_competitiveness(spark: SparkSession, root: str) -> DataFrame:
    """Pricing mart, published as ``gold_pricing.gold_pricing_precos_competitividade``."""
    return publish_table(
        Layers(spark, root).precos_competitividade, "gold_pricing", "gold_pricing_precos_competitividade"
    )


# ---------------------------------------------------------------- sales reports


def sales_kpis(
    spark: SparkSession, root: str, start: dt.date = dt.date(2024, 1, 1), end: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Headline sales figures for sales dated ``start`` to ``end`` inclusive."""
    return reports.sales_kpis(Layers(spark, root).fct_vendas, start, end)


def daily_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales_kpis(Layers(spark, root).fct_vendas)


def seasonality_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonality_by_hour(Layers(spark, root).fct_vendas)


def seasonality_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonality_by_weekday(Layers(spark, root).fct_vendas)


def seasonality_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    return reports.seasonality_weekday_hour(Layers(spark, root).fct_vendas)


def revenue_by_channel_day(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_channel_day(Layers(spark, root).fct_vendas)


def sales_band_by_month(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return reports.sales_band_by_month(Layers(spark, root, params).silver_vendas)


def monthly_revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.monthly_revenue_by_category(layers.fct_vendas, layers.dim_produtos)


# ---------------------------------------------------------------- customer reports


def _segments(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    layers = Layers(spark, root, params)
    return marts.customer_segments(layers.fct_vendas, layers.dim_clientes, layers.params, ranked=False)


def segment_summary(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return reports.segment_summary(_segments(spark, root, params))


def top_customers(spark: SparkSession, root: str, n: int = 10, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return reports.top_customers(_segments(spark, root, params), n)


def customers_by_state(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return reports.customers_by_state(_segments(spark, root, params))


def customer_state_segment_matrix(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return reports.customer_state_segment_matrix(_segments(spark, root, params))


def customer_registrations_by_month(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return reports.customer_registrations_by_month(layers.silver_clientes, layers.fct_vendas)


# ---------------------------------------------------------------- pricing reports


def price_position_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_position_by_class(Layers(spark, root).precos_competitividade)


def price_position_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_position_by_category(Layers(spark, root).precos_competitividade)


def price_alerts(spark: SparkSession, root: str, min_gap_pct: float = 5.0) -> DataFrame:
    return reports.price_alerts(Layers(spark, root).precos_competitividade, min_gap_pct)


def top_products_by_revenue(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    return reports.top_products_by_revenue(Layers(spark, root).precos_competitividade, n)


def category_price_band_mix(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    return reports.category_price_band_mix(Layers(spark, root, params).dim_produtos)


def executive_summary(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    layers = Layers(spark, root, params)
    segments = marts.customer_segments(layers.fct_vendas, layers.dim_clientes, layers.params, ranked=False)
    return reports.executive_summary(layers.vendas_temporais, segments, layers.precos_competitividade)


# ---------------------------------------------------------------- competitor analyses


def competitor_price_index(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return competitors.competitor_price_index(layers.fct_precos, layers.dim_concorrentes, layers.dim_produtos)


def cheapest_competitor_daily(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return competitors.cheapest_competitor_daily(layers.silver_preco_competidores, layers.dim_produtos)


def competitor_price_changes(spark: SparkSession, root: str) -> DataFrame:
    return competitors.competitor_price_changes(Layers(spark, root).silver_preco_competidores)


def latest_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    return competitors.latest_competitor_prices(Layers(spark, root).silver_preco_competidores)


def competitor_coverage(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return competitors.competitor_coverage(layers.silver_preco_competidores, layers.silver_produtos)


# ---------------------------------------------------------------- approximate rollups


def approx_distinct_customers_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_by_hour(Layers(spark, root).fct_vendas)


def approx_sale_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_sale_value_quantiles(Layers(spark, root).fct_vendas)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(Layers(spark, root).fct_vendas)


# ---------------------------------------------------------------- audits


def rejected_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales failing validation, written to the quarantine table
    ``quarantine.rejected_vendas``."""
    raw = read_source(spark, root, "vendas")
    return publish_table(audits.rejected_sales(raw), "quarantine", "rejected_vendas")


def rejected_competitor_prices(spark: SparkSession, root: str) -> DataFrame:
    """Raw observations failing validation, written to
    ``quarantine.rejected_preco_competidores``."""
    raw = read_source(spark, root, "preco_competidores")
    return publish_table(audits.rejected_competitor_prices(raw), "quarantine", "rejected_preco_competidores")


def sales_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return audits.sales_version_conflicts(read_source(spark, root, "vendas"))


def channel_values_report(spark: SparkSession, root: str) -> DataFrame:
    return audits.channel_values_report(read_source(spark, root, "vendas"))


def competitor_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return audits.competitor_name_variants(read_source(spark, root, "preco_competidores"))


def orphan_sale_customers(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return audits.orphan_sale_customers(layers.silver_vendas, layers.silver_clientes)


def infer_missing_customers(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return audits.infer_missing_customers(layers.silver_clientes, layers.raw["vendas"])


def product_catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    return audits.product_catalog_coverage(layers.dim_produtos, layers.fct_vendas, layers.fct_precos)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    layers = Layers(spark, root)
    segments = marts.customer_segments(layers.fct_vendas, layers.dim_clientes, layers.params, ranked=False)
    return audits.revenue_reconciliation(
        layers.fct_vendas, layers.vendas_temporais, segments, layers.precos_competitividade
    )


def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return audits.raw_null_profile(read_sources(spark, root))


# ---------------------------------------------------------------- data checks


def silver_data_tests(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Publish the silver tables, then report the failures of their 33 checks."""
    return run_silver_data_tests(spark, root, params)


def gold_data_tests(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Publish silver, the star schema and the marts, then report the failures of the
    31 gold checks."""
    return run_gold_data_tests(spark, root, params)


# ---------------------------------------------------------------- loads and refreshes


def extract_load_sources(spark: SparkSession, root: str) -> DataFrame:
    """Validate the four sources in ``root`` and replace the stored raw tables;
    returns rows read and rows stored per table."""
    return extract_load(spark, root)


def load_mixed_type_sources(spark: SparkSession, root: str) -> DataFrame:
    """Store sources whose files disagree on types as ``typed.<name>`` and profile them."""
    return load_mixed_types(spark, root)


def extract_from_object_store(spark: SparkSession, bucket: str, store: ObjectStore | None = None) -> DataFrame:
    """The same load from S3-compatible storage (``bucket`` such as ``s3a://raw``)."""
    return _extract_from_object_store(spark, bucket, store)


def full_refresh(spark: SparkSession, root: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Load the raw tables and rebuild every published table in dependency order."""
    return _full_refresh(spark, root, params)


def export_marts_to_database(
    spark: SparkSession,
    root: str,
    url: str,
    user: str | None = None,
    password: str | None = None,
    ssl_mode: str | None = None,
    driver: str | None = None,
    params: Params = DEFAULT_PARAMS,
) -> DataFrame:
    """Rebuild the published tables, then replace the star schema and marts in the
    database at ``url``; returns rows written per table."""
    _full_refresh(spark, root, params)
    tables = published(spark, GOLD_TABLES + MART_TABLES)
    return export_tables(spark, tables, url, user, password, ssl_mode, driver)


# ---------------------------------------------------------------- freshness and retention


def stale_competitor_prices(spark: SparkSession, root: str, max_age_days: int = 30) -> DataFrame:
    """Competitor and product pairs not observed for more than ``max_age_days``."""
    return competitors.stale_competitor_prices(Layers(spark, root).silver_preco_competidores, max_age_days)


def customer_repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and repeat buyers per customer registration cohort."""
    layers = Layers(spark, root)
    return reports.customer_repeat_purchase_rate(layers.silver_clientes, layers.fct_vendas)


def price_index_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly basket index of our list prices against observed competitor prices."""
    layers = Layers(spark, root)
    return competitors.price_index_by_category_month(layers.fct_precos, layers.dim_produtos)


# ---------------------------------------------------------------- sales in their context


def market_price_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's price beside the cheapest competitor price known at its time."""
    layers = Layers(spark, root)
    prices = silver.valid_prices(layers.raw["preco_competidores"])
    tasks = market.market_tasks(layers.raw["vendas"].count(), prices)
    return market.market_price_at_sale(layers.silver_vendas, prices, tasks=tasks)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer with its period of validity."""
    return history.customer_history(read_source(spark, root, "clientes"))


def products_bought_together(spark: SparkSession, root: str, n: int = 10, least: int = 5) -> DataFrame:
    """For each product the others that its buyers buy unusually often."""
    return baskets.products_bought_together(Layers(spark, root).fct_vendas, n, least)


def product_demand_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 12, 4)) -> DataFrame:
    """Units that each product will sell in the four weeks from ``start``."""
    return forecast.product_demand_forecast(Layers(spark, root).fct_vendas, start)


def customer_return_forecast(spark: SparkSession, root: str, start: dt.date = dt.date(2025, 10, 3)) -> DataFrame:
    """Chance that each customer buys again in the 90 days from ``start``."""
    return forecast.customer_return_forecast(Layers(spark, root).fct_vendas, start)


def sales_when_undercut(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per day of each product while a competitor was cheaper, beside other days."""
    layers = Layers(spark, root)
    return market.sales_when_undercut(layers.fct_vendas, layers.silver_preco_competidores, layers.dim_produtos)
