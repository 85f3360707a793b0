"""Star schema: four dimensions and two facts built from the silver tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions import surrogate_key
from retailstar.functions.calendar import ENGLISH_MONTHS, calendar_columns
from retailstar.operators import union_distinct
from retailstar.plans.silver import (
    SILVER_CUSTOMERS_SQL,
    SILVER_PRICES_SQL,
    SILVER_PRODUCTS_SQL,
    SILVER_SALES_SQL,
)


def dim_customers(silver_clientes: DataFrame) -> DataFrame:
    """Current cleaned customers without the audit column; no placeholders."""
    return silver_clientes.select("id_cliente", "nome_cliente", "estado", "pais", "data_cadastro")


def dim_products(silver_produtos: DataFrame) -> DataFrame:
    """Catalogued and inferred products without the audit column."""
    return silver_produtos.select(
        "id_produto", "nome_produto", "categoria", "marca", "preco_atual", "faixa_preco",
        "status_cadastro", "data_criacao",
    )


def dim_dates(
    silver_vendas: DataFrame,
    silver_precos: DataFrame,
    month_names: Sequence[str] = ENGLISH_MONTHS,
) -> DataFrame:
    """Calendar attributes of every date with a valid sale or observation.

    The distinct dates are taken from each fact before the union (map-side combined),
    so the shuffle carries at most one row per date and input task.
    """
    dates = union_distinct(
        silver_vendas.select(F.col("data_da_venda").alias("data")).where(F.col("data").isNotNull()).distinct(),
        silver_precos.select(F.col("data_da_coleta").alias("data")).where(F.col("data").isNotNull()).distinct(),
    )
    cols = calendar_columns(F.col("data"), month_names)
    return dates.select("data", *[c.alias(n) for n, c in cols.items()])


def competitor_key(name_col) -> "F.Column":
    """Key of a competitor: MD5 of its case-folded cleaned name."""
    return F.md5(F.lower(name_col))


def dim_competitors(silver_precos: DataFrame) -> DataFrame:
    """Each distinct cleaned competitor name with its hashed key."""
    names = silver_precos.select("nome_concorrente").distinct()
    return names.select(competitor_key(F.col("nome_concorrente")).alias("concorrente_key"), "nome_concorrente")


def fact_sales(silver_vendas: DataFrame) -> DataFrame:
    """One row per sale; ``data_venda`` is the day of the sale (the date key)."""
    return silver_vendas.select(
        "id_venda", "id_cliente", "id_produto",
        F.col("data_da_venda").alias("data_venda"),
        "canal_venda", "quantidade", "preco_unitario", "receita_total", "hora_venda",
    )


def fact_competitor_prices(silver_precos: DataFrame) -> DataFrame:
    """Observations re-keyed to the competitor dimension.

    The key hashes product, competitor key and day, so it differs from the silver key
    of the same name and must never be joined to it.
    """
    ckey = competitor_key(F.col("nome_concorrente"))
    return silver_precos.select(
        surrogate_key(F.col("id_produto"), ckey, F.date_format("data_da_coleta", "yyyy-MM-dd")).alias(
            "preco_competidor_key"
        ),
        "id_produto",
        ckey.alias("concorrente_key"),
        "data_da_coleta",
        "preco_concorrente",
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

DIM_CUSTOMERS_SQL = "dim_clientes AS (SELECT id_cliente, nome_cliente, estado, pais, data_cadastro FROM silver_clientes)"

DIM_PRODUCTS_SQL = """dim_produtos AS (
  SELECT id_produto, nome_produto, categoria, marca, preco_atual, faixa_preco, status_cadastro, data_criacao
  FROM silver_produtos)"""

DIM_DATES_SQL = """dim_datas AS (
  SELECT data, CAST(year(data) AS INTEGER) AS ano, CAST(month(data) AS INTEGER) AS mes,
         CAST(day(data) AS INTEGER) AS dia, CAST(dayofweek(data) AS INTEGER) AS dia_semana,
         ['Domingo','Segunda','Terca','Quarta','Quinta','Sexta','Sabado'][dayofweek(data) + 1] AS dia_semana_nome,
         CAST(quarter(data) AS INTEGER) AS trimestre, monthname(data) AS nome_mes,
         CAST(weekofyear(data) AS INTEGER) AS numero_semana,
         dayofweek(data) IN (0, 6) AS is_fim_de_semana, day(data) = 1 AS is_primeiro_dia_mes
  FROM (SELECT data_da_venda AS data FROM silver_vendas UNION SELECT data_da_coleta FROM silver_preco_competidores) d
  WHERE data IS NOT NULL)"""

DIM_COMPETITORS_SQL = """dim_concorrentes AS (
  SELECT md5(lower(nome_concorrente)) AS concorrente_key, nome_concorrente
  FROM (SELECT DISTINCT nome_concorrente FROM silver_preco_competidores) n)"""

FACT_SALES_SQL = """fct_vendas AS (
  SELECT id_venda, id_cliente, id_produto, data_da_venda AS data_venda, canal_venda, quantidade,
         preco_unitario, receita_total, hora_venda FROM silver_vendas)"""

FACT_PRICES_SQL = """fct_precos AS (
  SELECT md5(id_produto || '|' || md5(lower(nome_concorrente)) || '|' || strftime(data_da_coleta, '%Y-%m-%d')) AS preco_competidor_key,
         id_produto, md5(lower(nome_concorrente)) AS concorrente_key, data_da_coleta, preco_concorrente
  FROM silver_preco_competidores)"""

# Every silver and star step, for reference queries that need several of them.
STAR_SQL = ",".join(
    [
        SILVER_SALES_SQL,
        SILVER_CUSTOMERS_SQL,
        SILVER_PRODUCTS_SQL,
        SILVER_PRICES_SQL,
        DIM_CUSTOMERS_SQL,
        DIM_PRODUCTS_SQL,
        DIM_DATES_SQL,
        DIM_COMPETITORS_SQL,
        FACT_SALES_SQL,
        FACT_PRICES_SQL,
    ]
)

DIM_CUSTOMERS_QUERY = f"WITH {STAR_SQL} SELECT * FROM dim_clientes"
DIM_PRODUCTS_QUERY = f"WITH {STAR_SQL} SELECT * FROM dim_produtos"
DIM_DATES_QUERY = f"WITH {STAR_SQL} SELECT * FROM dim_datas"
DIM_COMPETITORS_QUERY = f"WITH {STAR_SQL} SELECT * FROM dim_concorrentes"
FACT_SALES_QUERY = f"WITH {STAR_SQL} SELECT * FROM fct_vendas"
FACT_PRICES_QUERY = f"WITH {STAR_SQL} SELECT * FROM fct_precos"
