"""Jobs that read only the tables published by the last refresh.

They work while the raw tables cannot be read, and rows that arrive after a refresh change nothing until the next.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from retailstar.plans import reports
from retailstar.plans.adhoc import REVENUE_BY_STATE_SQL, query_marts
from retailstar.plans.changes import published_changes
from retailstar.plans.contracts import gold_data_tests, silver_data_tests
from retailstar.refresh import GOLD_TABLES, MART_TABLES, SILVER_TABLES, TAGS_PROPERTY, published
from retailstar.sources.catalog import LAYER_NAMESPACES, publish_table
from retailstar.sources.parts import current_version
from retailstar.sources.refresh_log import refreshes, tables_as_of

DICTIONARY_COLUMNS = (
    "namespace string, table_name string, kind string, tags array<string>, column_position int, column_name string, data_type string"
)


def answer_from_marts(spark: SparkSession, sql: str = REVENUE_BY_STATE_SQL, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Answer a read-only query over the published star schema and marts, which it names without namespace.
    ``args`` are bound to its named parameters."""
    return query_marts(spark, sql, args if args is not None else {"min_revenue": 5000}, published(spark, GOLD_TABLES + MART_TABLES))


def check_published_tables(spark: SparkSession) -> DataFrame:
    """Failures of all declared checks on the published silver tables, star schema and marts."""
    gold = gold_data_tests(published(spark, GOLD_TABLES + MART_TABLES))
    return silver_data_tests(published(spark, SILVER_TABLES)).unionByName(gold)


def dashboard_reports(spark: SparkSession) -> dict[tuple[str, str], tuple[DataFrame, str]]:
    """The reports of each dashboard page with the column that names their rows."""
    tables = published(spark, GOLD_TABLES + MART_TABLES)
    sales = tables["gold_fct_vendas"]
    customers = tables["gold_customer_success_clientes_segmentacao"]
    prices = tables["gold_pricing_precos_competitividade"]
    return {
        ("vendas", "daily_sales_kpis"): (reports.daily_sales_kpis(sales), "data_venda"),
        ("vendas", "seasonality_by_hour"): (reports.seasonality_by_hour(sales), "hora_venda"),
        ("vendas", "seasonality_by_weekday"): (reports.seasonality_by_weekday(sales), "dia_semana"),
        ("clientes", "segment_summary"): (reports.segment_summary(customers), "segmento_cliente"),
        ("clientes", "top_customers"): (reports.top_customers(customers.drop("ranking_receita")), "ranking_receita"),
        ("clientes", "customers_by_state"): (reports.customers_by_state(customers), "estado"),
        ("pricing", "price_position_by_class"): (reports.price_position_by_class(prices), "classificacao_preco"),
        ("pricing", "price_position_by_category"): (reports.price_position_by_category(prices), "categoria"),
        ("pricing", "price_alerts"): (reports.price_alerts(prices), "produto_id"),
    }


def publish_dashboard(spark: SparkSession) -> DataFrame:
    """Fill ``dashboard.pages`` for the sales, customer and pricing directors, replacing the earlier contents.

    One row per report row and figure: ``page``, ``report``, ``item`` (what the report row is about, as text), ``metric`` and ``value``."""
    parts = []
    for (page, report), (rows, key) in dashboard_reports(spark).items():
        figures = [f.name for f in rows.schema if isinstance(f.dataType, NumericType) and f.name != key]
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in figures)))
        parts.append(
            rows.select(F.col(key).cast("string").alias("item"), values.alias("figure")).select(
                F.lit(page).alias("page"), F.lit(report).alias("report"), "item", "figure.metric", "figure.value"
            )
        )
    return publish_table(reduce(DataFrame.unionByName, parts), "dashboard", "pages")


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Every published table and view with its columns, from what the catalog knows about them.

    A table counts as published if a refresh has stored tags with it."""
    rows = []
    for namespace in LAYER_NAMESPACES.values():
        if not spark.catalog.databaseExists(namespace):
            continue
        for table in spark.catalog.listTables(namespace):
            if table.isTemporary:
                continue
            properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{table.name}`").collect()}
            if TAGS_PROPERTY not in properties:
                continue
            plain_view = table.tableType == "VIEW" and current_version(spark, namespace, table.name) is None
            about = (namespace, table.name, "view" if plain_view else "table", sorted(properties[TAGS_PROPERTY].split(",")))
            columns = spark.table(f"{namespace}.{table.name}").dtypes
            rows += [(*about, i, name, kind) for i, (name, kind) in enumerate(columns, 1)]
    return spark.createDataFrame(rows, DICTIONARY_COLUMNS)


def label_counts(spark: SparkSession) -> DataFrame:
    """Rows of every price band and customer segment in the published tables: ``table_name``, ``column_name``, ``label`` and ``rows``."""
    tables = published(spark, SILVER_TABLES + GOLD_TABLES + MART_TABLES)
    labelled = {
        "silver_vendas": "faixa_preco",
        "silver_produtos": "faixa_preco",
        "gold_dim_produtos": "faixa_preco",
        "gold_customer_success_clientes_segmentacao": "segmento_cliente",
    }
    counts = [
        tables[table].groupBy(F.col(column).alias("label")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "label", "rows"
        )
        for table, column in labelled.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def refresh_changes(spark: SparkSession, earlier: str | None = None, later: str | None = None) -> DataFrame:
    """What a refresh changed in the published tables, by default the newest beside the one before it.

    ``earlier`` and ``later`` are names given by :func:`retailstar.sources.refresh_log.refreshes`. See
    :func:`retailstar.plans.changes.published_changes` for the result."""
    if earlier is None or later is None:
        known = refreshes(spark)
        if len(known) < 2:
            raise ValueError("fewer than two refreshes are recorded")
        earlier, later = earlier or known[-2], later or known[-1]
    return published_changes(tables_as_of(spark, earlier), tables_as_of(spark, later))
