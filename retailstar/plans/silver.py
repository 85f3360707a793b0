"""Silver layer: typed, cleaned and deduplicated copies of the four raw tables.

Validation always precedes deduplication, so an invalid newer version of a row never
hides a valid older one. Each table carries ``silver_processado_em``, the time of the
run that produced it (one value for every row).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from retailstar.config import DEFAULT_PARAMS, NOT_PROVIDED, Params
from retailstar.functions import (
    band,
    clean_label,
    id_text,
    sale_price_band,
    slug_label,
    surrogate_key,
    title_label,
    to_int,
    to_money,
    upper_label,
    weekday_number,
)
from retailstar.operators import infer_members, latest_per_key
from retailstar.operators.members import distinct_keys

AUDIT = "silver_processado_em"

SALES_COLUMNS = (
    "id_venda", "data_venda", "id_cliente", "id_produto", "canal_venda", "quantidade",
    "preco_unitario", "receita_total", "faixa_preco", "data_da_venda", "ano_venda",
    "mes_venda", "dia_venda", "dia_semana", "hora_venda", AUDIT,
)
CUSTOMER_COLUMNS = ("id_cliente", "nome_cliente", "estado", "pais", "data_cadastro", AUDIT)
PRODUCT_COLUMNS = (
    "id_produto", "nome_produto", "categoria", "marca", "preco_atual", "data_criacao",
    "faixa_preco", "status_cadastro", AUDIT,
)
PRICE_COLUMNS = (
    "preco_competidor_key", "id_produto", "nome_concorrente", "preco_concorrente",
    "data_coleta", "data_da_coleta", AUDIT,
)

# Reasons a raw sale is rejected, in the order they are tested.
SALE_REJECT_REASONS = (
    "missing_id_venda",
    "missing_id_cliente",
    "missing_id_produto",
    "missing_data_venda",
    "bad_quantidade",
    "bad_preco",
)
# Reasons a raw competitor price observation is rejected, in the order they are tested.
PRICE_REJECT_REASONS = ("missing_id_produto", "missing_concorrente", "missing_data_coleta", "bad_preco")


def audit_time(run_time: dt.datetime | None) -> Column:
    """The run timestamp as a literal, so every row and every retried task agree."""
    if run_time is None:
        run_time = dt.datetime.now(dt.timezone.utc)
    return F.lit(run_time).cast("timestamp")


def _quantity(df: DataFrame, name: str = "quantidade") -> Column:
    return to_int(name, df.schema[name].dataType)


def clean_ids(raw: DataFrame) -> DataFrame:
    """``raw`` with its id columns as cleaned text where they aren't whole numbers, so that ``7.0``, ``"7"``
    and ``" 7 "`` are one id and a blank one is NULL before rows are filtered, grouped or joined by them.
    Whole numbers need no cleaning and stay as they are, which is cheaper to group by."""
    unclean = [f.name for f in raw.schema if f.name.startswith("id_") and not isinstance(f.dataType, IntegralType)]
    return raw.withColumns({name: id_text(name) for name in unclean}) if unclean else raw


# ---------------------------------------------------------------- sales


def sale_typing(vendas: DataFrame) -> dict[str, Column]:
    """Typed expressions over the raw sale columns: ids as text, the cleaned channel,
    integer quantity and two-decimal price."""
    return {
        "id_venda": id_text("id_venda"),
        "data_venda": F.col("data_venda").cast("timestamp_ntz"),
        "id_cliente": id_text("id_cliente"),
        "id_produto": id_text("id_produto"),
        "canal_venda": slug_label("canal_venda"),
        "quantidade": _quantity(vendas),
        "preco_unitario": to_money("preco_unitario"),
    }


def typed_sales(vendas: DataFrame, with_key: bool = False) -> DataFrame:
    """Raw sales with ids as text, the cleaned channel and typed measures; with
    ``with_key``, also the sale id to group by as ``_key``."""
    vendas = clean_ids(vendas)
    cols = [e.alias(n) for n, e in sale_typing(vendas).items()]
    if with_key:
        cols.append(F.col("id_venda").alias("_key"))
    return vendas.select(*cols)


def sale_reject_reason(col: Callable[[str], Column] = F.col) -> Column:
    """First failed validation rule of a sale, NULL when the sale is valid.

    ``col`` resolves a typed column name; by default the typed columns themselves."""
    q, p = col("quantidade"), col("preco_unitario")
    return (
        F.when(col("id_venda").isNull(), "missing_id_venda")
        .when(col("id_cliente").isNull(), "missing_id_cliente")
        .when(col("id_produto").isNull(), "missing_id_produto")
        .when(col("data_venda").isNull(), "missing_data_venda")
        .when(q.isNull() | (q <= 0), "bad_quantidade")
        .when(p.isNull() | (p <= 0), "bad_preco")
    )


def valid_sales(vendas: DataFrame, with_key: bool = False) -> DataFrame:
    """Typed sales that pass validation (all versions, before deduplication)."""
    typed = typed_sales(vendas, with_key)
    return typed.where(
        F.col("id_venda").isNotNull()
        & F.col("id_cliente").isNotNull()
        & F.col("id_produto").isNotNull()
        & F.col("data_venda").isNotNull()
        & (F.col("quantidade") > 0)
        & (F.col("preco_unitario") > 0)
    )


SALE_VERSION_ORDER = ("data_venda", "id_cliente", "id_produto", "canal_venda", "quantidade", "preco_unitario")


def sale_parts() -> dict[str, Column]:
    """Revenue and date parts, which follow from the other columns of a sale."""
    ts = F.col("data_venda")
    return {
        "receita_total": F.col("quantidade") * F.col("preco_unitario"),
        "data_da_venda": F.to_date(ts),
        "ano_venda": F.year(ts),
        "mes_venda": F.month(ts),
        "dia_venda": F.dayofmonth(ts),
        "dia_semana": weekday_number(ts),
        "hora_venda": F.hour(ts),
    }


def enrich_sales(latest: DataFrame, params: Params, run_time: Column) -> DataFrame:
    """Revenue, band and date parts of sales."""
    revenue, *dates = (value.alias(name) for name, value in sale_parts().items())
    return latest.select(
        "id_venda", "data_venda", "id_cliente", "id_produto", "canal_venda", "quantidade", "preco_unitario",
        revenue,
        sale_price_band("preco_unitario", params.sale_cheap_max, params.sale_mid_max).alias("faixa_preco"),
        *dates,
        run_time.alias(AUDIT),
    )


def silver_sales(vendas: DataFrame, params: Params = DEFAULT_PARAMS, run_time: dt.datetime | None = None) -> DataFrame:
    """Clean, validate and deduplicate sales: one row per ``id_venda``, the newest
    valid version (ties to the greatest customer, product, channel, quantity, price)."""
    latest = latest_per_key(valid_sales(vendas, with_key=True).drop("id_venda"), ["_key"], SALE_VERSION_ORDER)
    return enrich_sales(latest.withColumn("id_venda", id_text("_key")), params, audit_time(run_time))


# ---------------------------------------------------------------- customers


def typed_customers(clientes: DataFrame) -> DataFrame:
    return clean_ids(clientes).where(F.col("id_cliente").isNotNull()).select(
        F.col("id_cliente").alias("_key"),
        id_text("id_cliente").alias("id_cliente"),
        clean_label("nome_cliente").alias("nome_cliente"),
        upper_label("estado").alias("estado"),
        title_label("pais").alias("pais"),
        F.col("data_cadastro").cast("timestamp_ntz").alias("data_cadastro"),
    )


CUSTOMER_VERSION_ORDER = ("data_cadastro", "nome_cliente", "estado", "pais")


def customer_rows(typed: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    return typed.select(*CUSTOMER_COLUMNS[:-1], audit_time(run_time).alias(AUDIT))


def silver_customers(clientes: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """One row per customer: the latest registration (NULL dates lose), ties to the
    greatest name, state and country."""
    latest = latest_per_key(typed_customers(clientes), ["_key"], CUSTOMER_VERSION_ORDER)
    return customer_rows(latest, run_time)


# ---------------------------------------------------------------- products


def typed_products(produtos: DataFrame) -> DataFrame:
    return clean_ids(produtos).where(F.col("id_produto").isNotNull()).select(
        F.col("id_produto").alias("_key"),
        id_text("id_produto").alias("id_produto"),
        clean_label("nome_produto").alias("nome_produto"),
        upper_label("categoria").alias("categoria"),
        upper_label("marca").alias("marca"),
        to_money("preco_atual").alias("preco_atual"),
        F.col("data_criacao").cast("timestamp_ntz").alias("data_criacao"),
    )


PRODUCT_VERSION_ORDER = ("data_criacao", "nome_produto", "categoria", "marca", "preco_atual")


def product_price_band(price: Column, params: Params) -> Column:
    return band(
        price,
        [
            (price.isNull(), NOT_PROVIDED),
            (price > F.lit(params.product_premium_min), "PREMIUM"),
            (price > F.lit(params.product_mid_min), "MEDIO"),
        ],
        "BASICO",
    )


def catalogued_products(produtos: DataFrame, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Current catalog row per product with its band, status ``CADASTRADO``."""
    latest = latest_per_key(typed_products(produtos), ["_key"], PRODUCT_VERSION_ORDER)
    return latest.select(
        "id_produto", "nome_produto", "categoria", "marca", "preco_atual", "data_criacao",
        product_price_band(F.col("preco_atual"), params).alias("faixa_preco"),
        F.lit("CADASTRADO").alias("status_cadastro"),
    )


def product_placeholder() -> dict[str, Column]:
    """Attributes of a product referenced by sales or observations but not catalogued."""
    return {
        "nome_produto": F.concat(F.lit("Produto sem cadastro "), F.col("id_produto")),
        "categoria": F.lit(NOT_PROVIDED),
        "marca": F.lit(NOT_PROVIDED),
        "preco_atual": F.lit(None),
        "data_criacao": F.lit(None),
        "faixa_preco": F.lit(NOT_PROVIDED),
        "status_cadastro": F.lit("INFERIDO"),
    }


def referenced_products(vendas: DataFrame, precos: DataFrame) -> DataFrame:
    """Distinct product ids named by any raw sale or observation, rejected rows included.

    The distinct runs on the id as it is grouped by (map-side combined) before the text cast."""
    ids = distinct_keys([clean_ids(t.select("id_produto")) for t in (vendas, precos)], "id_produto")
    return ids.select(id_text("id_produto").alias("id_produto"))


def silver_products(
    produtos: DataFrame,
    vendas: DataFrame,
    precos: DataFrame,
    params: Params = DEFAULT_PARAMS,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Catalogued products plus an ``INFERIDO`` placeholder for each referenced id
    missing from the catalog."""
    catalog = catalogued_products(produtos, params)
    full = infer_members(catalog, referenced_products(vendas, precos), "id_produto", product_placeholder())
    return full.select(*PRODUCT_COLUMNS[:-1], audit_time(run_time).alias(AUDIT))


# ---------------------------------------------------------------- competitor prices


def price_typing() -> dict[str, Column]:
    """Typed expressions over the raw observation columns."""
    return {
        "id_produto": id_text("id_produto"),
        "nome_concorrente": title_label("nome_concorrente"),
        "preco_concorrente": to_money("preco_concorrente"),
        "data_coleta": F.col("data_coleta").cast("timestamp_ntz"),
    }


def typed_prices(precos: DataFrame, with_key: bool = False) -> DataFrame:
    precos = clean_ids(precos)
    cols = [e.alias(n) for n, e in price_typing().items()]
    if with_key:
        cols.append(F.col("id_produto").alias("_key"))
    return precos.select(*cols)


def price_reject_reason(col: Callable[[str], Column] = F.col) -> Column:
    """First failed validation rule of an observation, NULL when it is valid."""
    p = col("preco_concorrente")
    return (
        F.when(col("id_produto").isNull(), "missing_id_produto")
        .when(col("nome_concorrente") == F.lit(NOT_PROVIDED), "missing_concorrente")
        .when(col("data_coleta").isNull(), "missing_data_coleta")
        .when(p.isNull() | (p <= 0), "bad_preco")
    )


def valid_prices(precos: DataFrame, with_key: bool = False) -> DataFrame:
    typed = typed_prices(precos, with_key)
    return typed.where(
        F.col("id_produto").isNotNull()
        & (F.col("nome_concorrente") != F.lit(NOT_PROVIDED))
        & F.col("data_coleta").isNotNull()
        & (F.col("preco_concorrente") > 0)
    )


def silver_price_key(id_col: Column, name_col: Column, day_col: Column) -> Column:
    return surrogate_key(id_col, F.lower(name_col), F.date_format(day_col, "yyyy-MM-dd"))


def latest_prices(valid: DataFrame) -> DataFrame:
    """Last valid observation per product, competitor (case-folded) and day; ties to
    the greatest price."""
    if "_key" not in valid.columns:
        valid = valid.withColumn("_key", F.col("id_produto"))
    keyed = valid.select(
        "*",
        F.lower("nome_concorrente").alias("_name_key"),
        F.to_date("data_coleta").alias("data_da_coleta"),
    )
    shown = ["nome_concorrente", "preco_concorrente", "data_coleta", "data_da_coleta"]
    latest = latest_per_key(
        keyed,
        ["_key", "_name_key", "data_da_coleta"],
        ["data_coleta", "preco_concorrente", "nome_concorrente"],
        keep=["_key", *shown],
    )
    return latest.select(id_text("_key").alias("id_produto"), *shown)


def silver_competitor_prices(precos: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    return price_rows(latest_prices(valid_prices(precos, with_key=True)), run_time)


def price_rows(valid: DataFrame, run_time: dt.datetime | None = None) -> DataFrame:
    """Valid observations with the columns of the silver table."""
    day = F.to_date("data_coleta")
    return valid.select(
        silver_price_key(F.col("id_produto"), F.col("nome_concorrente"), day).alias("preco_competidor_key"),
        "id_produto", "nome_concorrente", "preco_concorrente", "data_coleta", day.alias("data_da_coleta"),
        audit_time(run_time).alias(AUDIT),
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant is a named query step over the raw tables, used to compose reference
# queries for tests. They leave out the run-time audit column.

TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all({x}, '[\\p{{L}}\\p{{Nd}}]*[^\\p{{L}}\\p{{Nd}}]*'), "
    "lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), '')"
)


def _title_sql(x: str) -> str:
    return TITLE_CASE_SQL.format(x=x)


SILVER_SALES_SQL = f"""
silver_vendas AS (
  SELECT id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario,
         CAST(quantidade * preco_unitario AS DECIMAL(21,2)) AS receita_total,
         CASE WHEN preco_unitario < 100 THEN 'barato' WHEN preco_unitario <= 500 THEN 'medio' ELSE 'caro' END AS faixa_preco,
         CAST(data_venda AS DATE) AS data_da_venda,
         CAST(year(data_venda) AS INTEGER) AS ano_venda,
         CAST(month(data_venda) AS INTEGER) AS mes_venda,
         CAST(day(data_venda) AS INTEGER) AS dia_venda,
         CAST(dayofweek(data_venda) AS INTEGER) AS dia_semana,
         CAST(hour(data_venda) AS INTEGER) AS hora_venda
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id_venda ORDER BY data_venda DESC, id_cliente DESC,
             id_produto DESC, canal_venda DESC, quantidade DESC, preco_unitario DESC) AS rn
    FROM (
      SELECT CAST(id_venda AS VARCHAR) AS id_venda, CAST(data_venda AS TIMESTAMP) AS data_venda,
             CAST(id_cliente AS VARCHAR) AS id_cliente, CAST(id_produto AS VARCHAR) AS id_produto,
             COALESCE(NULLIF(replace(lower(trim(canal_venda, ' ')), ' ', '_'), ''), '{NOT_PROVIDED}') AS canal_venda,
             CAST(quantidade AS INTEGER) AS quantidade, CAST(preco_unitario AS DECIMAL(10,2)) AS preco_unitario
      FROM vendas) typed
    WHERE id_venda IS NOT NULL AND id_cliente IS NOT NULL AND id_produto IS NOT NULL
      AND data_venda IS NOT NULL AND quantidade > 0 AND preco_unitario > 0) ranked
  WHERE rn = 1)"""

SILVER_CUSTOMERS_SQL = f"""
silver_clientes AS (
  SELECT id_cliente, nome_cliente, estado, pais, data_cadastro FROM (
    SELECT *, row_number() OVER (PARTITION BY id_cliente ORDER BY data_cadastro DESC NULLS LAST,
             nome_cliente DESC, estado DESC, pais DESC) AS rn
    FROM (
      SELECT CAST(id_cliente AS VARCHAR) AS id_cliente,
             COALESCE(NULLIF(trim(nome_cliente, ' '), ''), '{NOT_PROVIDED}') AS nome_cliente,
             COALESCE(NULLIF(upper(trim(estado, ' ')), ''), '{NOT_PROVIDED}') AS estado,
             COALESCE(NULLIF({_title_sql("trim(pais, ' ')")}, ''), '{NOT_PROVIDED}') AS pais,
             CAST(data_cadastro AS TIMESTAMP) AS data_cadastro
      FROM clientes WHERE id_cliente IS NOT NULL) typed) ranked
  WHERE rn = 1)"""

SILVER_PRODUCTS_SQL = f"""
catalogo AS (
  SELECT id_produto, nome_produto, categoria, marca, preco_atual, data_criacao,
         CASE WHEN preco_atual IS NULL THEN '{NOT_PROVIDED}' WHEN preco_atual > 1000 THEN 'PREMIUM'
              WHEN preco_atual > 500 THEN 'MEDIO' ELSE 'BASICO' END AS faixa_preco,
         'CADASTRADO' AS status_cadastro
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id_produto ORDER BY data_criacao DESC NULLS LAST,
             nome_produto DESC, categoria DESC, marca DESC, preco_atual DESC NULLS LAST) AS rn
    FROM (
      SELECT CAST(id_produto AS VARCHAR) AS id_produto,
             COALESCE(NULLIF(trim(nome_produto, ' '), ''), '{NOT_PROVIDED}') AS nome_produto,
             COALESCE(NULLIF(upper(trim(categoria, ' ')), ''), '{NOT_PROVIDED}') AS categoria,
             COALESCE(NULLIF(upper(trim(marca, ' ')), ''), '{NOT_PROVIDED}') AS marca,
             CAST(preco_atual AS DECIMAL(10,2)) AS preco_atual,
             CAST(data_criacao AS TIMESTAMP) AS data_criacao
      FROM produtos WHERE id_produto IS NOT NULL) typed) ranked
  WHERE rn = 1),
silver_produtos AS (
  SELECT * FROM catalogo
  UNION ALL
  SELECT r.id_produto, 'Produto sem cadastro ' || r.id_produto, '{NOT_PROVIDED}', '{NOT_PROVIDED}',
         CAST(NULL AS DECIMAL(10,2)), CAST(NULL AS TIMESTAMP), '{NOT_PROVIDED}', 'INFERIDO'
  FROM (SELECT DISTINCT CAST(id_produto AS VARCHAR) AS id_produto FROM (
          SELECT id_produto FROM vendas UNION ALL SELECT id_produto FROM preco_competidores) u
        WHERE id_produto IS NOT NULL) r
  WHERE r.id_produto NOT IN (SELECT id_produto FROM catalogo))"""

SILVER_PRICES_SQL = f"""
silver_preco_competidores AS (
  SELECT md5(id_produto || '|' || lower(nome_concorrente) || '|' || strftime(data_da_coleta, '%Y-%m-%d')) AS preco_competidor_key,
         id_produto, nome_concorrente, preco_concorrente, data_coleta, data_da_coleta
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id_produto, lower(nome_concorrente), data_da_coleta
             ORDER BY data_coleta DESC, preco_concorrente DESC, nome_concorrente DESC) AS rn
    FROM (
      SELECT CAST(id_produto AS VARCHAR) AS id_produto,
             COALESCE(NULLIF({_title_sql("trim(nome_concorrente, ' ')")}, ''), '{NOT_PROVIDED}') AS nome_concorrente,
             CAST(preco_concorrente AS DECIMAL(10,2)) AS preco_concorrente,
             CAST(data_coleta AS TIMESTAMP) AS data_coleta,
             CAST(data_coleta AS DATE) AS data_da_coleta
      FROM preco_competidores) typed
    WHERE id_produto IS NOT NULL AND nome_concorrente <> '{NOT_PROVIDED}' AND data_coleta IS NOT NULL
      AND preco_concorrente > 0) ranked
  WHERE rn = 1)"""
