"""Audits of the cleaning rules: rejected rows, version conflicts, spelling maps,
orphans, catalog coverage, raw column profiles and cross-mart reconciliation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.config import NOT_PROVIDED, SOURCE_COLUMNS
from retailstar.functions import id_text, slug_label, title_label
from retailstar.operators import infer_members
from retailstar.plans.marts import MARTS_SQL
from retailstar.plans.profile import column_profile
from retailstar.plans.silver import (
    _title_sql,
    clean_ids,
    price_reject_reason,
    price_typing,
    sale_reject_reason,
    sale_typing,
)

# Cleaned sales channels the data contract accepts.
ACCEPTED_CHANNELS = ("ecommerce", "loja_fisica", NOT_PROVIDED)


# ---------------------------------------------------------------- quarantine


def rejected_sales(vendas: DataFrame) -> DataFrame:
    """Raw sales that fail validation, values unchanged, each with its first failed
    rule. Validity depends on the row alone, so copies are rejected separately."""
    typing = sale_typing(vendas)
    reason = sale_reject_reason(lambda n: typing[n])
    raw_cols = list(SOURCE_COLUMNS["vendas"])
    return vendas.select(*raw_cols, reason.alias("reason")).where(F.col("reason").isNotNull())


def rejected_competitor_prices(precos: DataFrame) -> DataFrame:
    """Raw observations that fail validation, unchanged, with the first failed rule."""
    typing = price_typing()
    reason = price_reject_reason(lambda n: typing[n])
    raw_cols = list(SOURCE_COLUMNS["preco_competidores"])
    return precos.select(*raw_cols, reason.alias("reason")).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------- sales audits


def sales_version_conflicts(vendas: DataFrame) -> DataFrame:
    """For each sale id with several raw rows: rows, distinct rows, valid rows, the
    time silver keeps and whether a newer invalid version was passed over.

    Two combinable aggregations: copies collapse per distinct raw row first (validity
    is a property of the row), then rows fold per id. A hot id is reduced map-side."""
    vendas = clean_ids(vendas)
    raw_cols = list(SOURCE_COLUMNS["vendas"])
    typing = sale_typing(vendas)
    valid = sale_reject_reason(lambda n: typing[n]).isNull()
    distinct_rows = (
        vendas.where(F.col("id_venda").isNotNull())
        .groupBy(*raw_cols)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .select("id_venda", "data_venda", "_copies", valid.alias("_valid"))
    )
    per_id = distinct_rows.groupBy(id_text("id_venda").alias("id_venda")).agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("_valid"), F.col("_copies")).otherwise(0)).alias("valid_rows"),
        F.max(F.when(F.col("_valid"), F.col("data_venda"))).alias("kept_data_venda"),
        F.max(F.when(~F.col("_valid"), F.col("data_venda"))).alias("_newest_invalid"),
    )
    return per_id.where(F.col("raw_rows") > 1).select(
        "id_venda",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        "distinct_rows",
        F.col("valid_rows").cast("bigint").alias("valid_rows"),
        "kept_data_venda",
        F.coalesce(F.col("_newest_invalid") > F.col("kept_data_venda"), F.lit(False)).alias("valid_lost"),
    )


def channel_values_report(vendas: DataFrame) -> DataFrame:
    """Each raw channel spelling (NULL included) with its cleaned value, row count and
    whether the cleaned value is an accepted channel."""
    per_value = vendas.groupBy(F.col("canal_venda").alias("raw_channel")).agg(F.count(F.lit(1)).alias("rows"))
    clean = slug_label("raw_channel")
    return per_value.select(
        "raw_channel", clean.alias("clean_channel"), "rows", clean.isin(*ACCEPTED_CHANNELS).alias("accepted")
    )


def orphan_sale_customers(silver_vendas: DataFrame, silver_clientes: DataFrame) -> DataFrame:
    """Valid sales whose customer id has no row in the cleaned customers."""
    # Distinct ids are compared first: a customer with a large share of all sales is one of them.
    orphans = silver_vendas.select("id_cliente").distinct().join(silver_clientes.select("id_cliente"), "id_cliente", "left_anti")
    return silver_vendas.join(orphans, "id_cliente", "left_semi").select("id_venda", "id_cliente", "data_da_venda", "receita_total")


def infer_missing_customers(silver_clientes: DataFrame, vendas: DataFrame) -> DataFrame:
    """Customers completed with an ``INFERIDO`` placeholder for each id that raw sales
    name (rejected rows too) but the customer table lacks."""
    known = silver_clientes.select(
        "id_cliente", "nome_cliente", "estado", "pais", "data_cadastro", F.lit("CADASTRADO").alias("status_cadastro")
    )
    referenced = clean_ids(vendas.select("id_cliente")).where(F.col("id_cliente").isNotNull()).distinct()
    placeholder = {
        "nome_cliente": F.concat(F.lit("Cliente sem cadastro "), F.col("id_cliente")),
        "estado": F.lit(NOT_PROVIDED),
        "pais": F.lit(NOT_PROVIDED),
        "data_cadastro": F.lit(None),
        "status_cadastro": F.lit("INFERIDO"),
    }
    return infer_members(known, referenced.select(id_text("id_cliente").alias("id_cliente")), "id_cliente", placeholder)


# ---------------------------------------------------------------- competitor audits


def competitor_name_variants(precos: DataFrame) -> DataFrame:
    """Each raw competitor spelling (NULL included) with its cleaned name, key, rows
    and rows passing validation."""
    typing = price_typing()
    valid = price_reject_reason(lambda n: typing[n]).isNull()
    per_value = precos.groupBy(F.col("nome_concorrente").alias("raw_name")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(valid).alias("valid_rows")
    )
    clean = title_label("raw_name")
    return per_value.select(
        "raw_name",
        clean.alias("clean_name"),
        F.when(clean != F.lit(NOT_PROVIDED), F.md5(F.lower(clean))).alias("concorrente_key"),
        "rows",
        "valid_rows",
    )


# ---------------------------------------------------------------- coverage and reconciliation


def product_catalog_coverage(dim_produtos: DataFrame, fct_vendas: DataFrame, fct_precos: DataFrame) -> DataFrame:
    """Catalogued against inferred products: counts, products sold, sales totals and
    competitor observations. Facts are summed per product before the join."""
    sales = fct_vendas.groupBy("id_produto").agg(
        F.sum("receita_total").alias("_r"), F.sum("quantidade").cast("bigint").alias("_q")
    )
    obs = fct_precos.groupBy("id_produto").agg(F.count(F.lit(1)).alias("_o"))
    joined = dim_produtos.select("id_produto", "status_cadastro").join(sales, "id_produto", "left").join(
        obs, "id_produto", "left"
    )
    return joined.groupBy("status_cadastro").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.count("_r").alias("produtos_vendidos"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("decimal(31,2)").alias("receita_total"),
        F.coalesce(F.sum("_q"), F.lit(0)).cast("bigint").alias("quantidade_total"),
        F.coalesce(F.sum("_o"), F.lit(0)).cast("bigint").alias("observacoes"),
    )


def revenue_reconciliation(
    fct_vendas: DataFrame, sales_hourly: DataFrame, segments: DataFrame, pricing: DataFrame
) -> DataFrame:
    """Revenue and units of the fact and of each mart, and whether they agree."""
    fact = fct_vendas.agg(F.sum("receita_total").alias("r"), F.sum("quantidade").alias("q")).select(
        F.lit("fact_sales").alias("source"), "r", "q"
    )
    parts = [
        fact,
        sales_hourly.agg(F.sum("receita_total").alias("r"), F.sum("quantidade_total").alias("q")).select(
            F.lit("sales_by_hour").alias("source"), "r", "q"
        ),
        segments.agg(F.sum("receita_total").alias("r")).select(
            F.lit("customer_segments").alias("source"), "r", F.lit(None).cast("bigint").alias("q")
        ),
        pricing.agg(F.sum("receita_total").alias("r"), F.sum("quantidade_total").alias("q")).select(
            F.lit("price_competitiveness").alias("source"), "r", "q"
        ),
    ]
    rows = reduce(DataFrame.unionByName, [p.select("source", F.col("r").cast("decimal(38,2)").alias("r"), F.col("q").cast("bigint").alias("q")) for p in parts])
    # The fact totals are one row; attach them to every source by a constant key.
    base = rows.where(F.col("source") == "fact_sales").select(F.lit(1).alias("_k"), F.col("r").alias("_fr"), F.col("q").alias("_fq"))
    joined = rows.withColumn("_k", F.lit(1)).join(F.broadcast(base), "_k", "left")
    matches = F.coalesce(F.col("r") == F.col("_fr"), F.col("r").isNull() & F.col("_fr").isNull()) & (
        F.col("q").isNull() | F.coalesce(F.col("q") == F.col("_fq"), F.lit(False))
    )
    return joined.select(
        "source", F.col("r").alias("receita_total"), F.col("q").alias("quantidade_total"), matches.alias("matches")
    )


# ---------------------------------------------------------------- raw profile


def raw_null_profile(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and documented column: rows, NULLs, blank strings (empty or only
    spaces) and distinct non-NULL values."""
    parts = [column_profile(raw[table], table, columns).drop("stored_type", "min_value", "max_value") for table, columns in SOURCE_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_SALE_REASON_SQL = """CASE WHEN id_venda IS NULL THEN 'missing_id_venda'
       WHEN id_cliente IS NULL THEN 'missing_id_cliente'
       WHEN id_produto IS NULL THEN 'missing_id_produto'
       WHEN data_venda IS NULL THEN 'missing_data_venda'
       WHEN quantidade IS NULL OR quantidade <= 0 THEN 'bad_quantidade'
       WHEN CAST(preco_unitario AS DECIMAL(10,2)) IS NULL OR CAST(preco_unitario AS DECIMAL(10,2)) <= 0 THEN 'bad_preco' END"""

REJECTED_SALES_QUERY = f"""SELECT * FROM (
  SELECT id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario,
         {_SALE_REASON_SQL} AS reason FROM vendas) r WHERE reason IS NOT NULL"""

SALES_VERSION_CONFLICTS_QUERY = f"""WITH t AS (
  SELECT CAST(id_venda AS VARCHAR) AS id_venda, data_venda, {_SALE_REASON_SQL} IS NULL AS valid, *
  EXCLUDE (id_venda, data_venda) FROM vendas WHERE id_venda IS NOT NULL),
d AS (SELECT id_venda, count(*) AS distinct_rows FROM (
        SELECT DISTINCT id_venda, data_venda, id_cliente, id_produto, canal_venda, quantidade, preco_unitario FROM t) x
      GROUP BY id_venda)
SELECT a.id_venda, CAST(a.raw_rows AS BIGINT) AS raw_rows, CAST(d.distinct_rows AS BIGINT) AS distinct_rows,
       CAST(a.valid_rows AS BIGINT) AS valid_rows, a.kept AS kept_data_venda,
       COALESCE(a.newest_invalid > a.kept, false) AS valid_lost
FROM (SELECT id_venda, count(*) AS raw_rows, count(*) FILTER (WHERE valid) AS valid_rows,
             max(data_venda) FILTER (WHERE valid) AS kept, max(data_venda) FILTER (WHERE NOT valid) AS newest_invalid
      FROM t GROUP BY id_venda) a JOIN d ON a.id_venda = d.id_venda
WHERE a.raw_rows > 1"""

CHANNEL_VALUES_REPORT_QUERY = """SELECT raw_channel, clean_channel, rows,
       clean_channel IN ('ecommerce', 'loja_fisica', 'NAO_INFORMADO') AS accepted FROM (
  SELECT canal_venda AS raw_channel,
         COALESCE(NULLIF(replace(lower(trim(canal_venda, ' ')), ' ', '_'), ''), 'NAO_INFORMADO') AS clean_channel,
         CAST(count(*) AS BIGINT) AS rows
  FROM vendas GROUP BY canal_venda) t"""

ORPHAN_SALE_CUSTOMERS_QUERY = f"""WITH {MARTS_SQL}
SELECT id_venda, id_cliente, data_da_venda, receita_total FROM silver_vendas
WHERE id_cliente NOT IN (SELECT id_cliente FROM silver_clientes)"""

INFER_MISSING_CUSTOMERS_QUERY = f"""WITH {MARTS_SQL}
SELECT id_cliente, nome_cliente, estado, pais, data_cadastro, 'CADASTRADO' AS status_cadastro FROM silver_clientes
UNION ALL
SELECT id_cliente, 'Cliente sem cadastro ' || id_cliente, 'NAO_INFORMADO', 'NAO_INFORMADO', CAST(NULL AS TIMESTAMP), 'INFERIDO'
FROM (SELECT DISTINCT CAST(id_cliente AS VARCHAR) AS id_cliente FROM vendas WHERE id_cliente IS NOT NULL) r
WHERE id_cliente NOT IN (SELECT id_cliente FROM silver_clientes)"""

PRODUCT_CATALOG_COVERAGE_QUERY = f"""WITH {MARTS_SQL}
SELECT p.status_cadastro, CAST(count(*) AS BIGINT) AS produtos, CAST(count(s.r) AS BIGINT) AS produtos_vendidos,
       CAST(COALESCE(sum(s.r), 0) AS DECIMAL(31,2)) AS receita_total,
       CAST(COALESCE(sum(s.q), 0) AS BIGINT) AS quantidade_total,
       CAST(COALESCE(sum(o.n), 0) AS BIGINT) AS observacoes
FROM dim_produtos p
LEFT JOIN (SELECT id_produto, sum(receita_total) AS r, sum(quantidade) AS q FROM fct_vendas GROUP BY id_produto) s
  ON p.id_produto = s.id_produto
LEFT JOIN (SELECT id_produto, count(*) AS n FROM fct_precos GROUP BY id_produto) o ON p.id_produto = o.id_produto
GROUP BY p.status_cadastro"""

REVENUE_RECONCILIATION_QUERY = f"""WITH {MARTS_SQL},
t AS (
  SELECT 'fact_sales' AS source, CAST(sum(receita_total) AS DECIMAL(38,2)) AS r, CAST(sum(quantidade) AS BIGINT) AS q FROM fct_vendas
  UNION ALL SELECT 'sales_by_hour', CAST(sum(receita_total) AS DECIMAL(38,2)), CAST(sum(quantidade_total) AS BIGINT) FROM vendas_temporais
  UNION ALL SELECT 'customer_segments', CAST(sum(receita_total) AS DECIMAL(38,2)), CAST(NULL AS BIGINT) FROM clientes_segmentacao
  UNION ALL SELECT 'price_competitiveness', CAST(sum(receita_total) AS DECIMAL(38,2)), CAST(sum(quantidade_total) AS BIGINT) FROM precos_competitividade)
SELECT t.source, t.r AS receita_total, t.q AS quantidade_total,
       COALESCE(t.r = f.r, t.r IS NULL AND f.r IS NULL) AND (t.q IS NULL OR COALESCE(t.q = f.q, false)) AS matches
FROM t, (SELECT r, q FROM t WHERE source = 'fact_sales') f"""


def _profile_sql(table: str, cols: tuple[str, ...], string_cols: set[str]) -> str:
    parts = []
    for c in cols:
        blanks = f"count(*) FILTER (WHERE trim({c}, ' ') = '')" if c in string_cols else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, CAST({blanks} AS BIGINT) AS blanks, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_STRING_COLUMNS = {"canal_venda", "nome_cliente", "estado", "pais", "nome_produto", "categoria", "marca", "nome_concorrente"}

RAW_NULL_PROFILE_QUERY = "\nUNION ALL ".join(
    _profile_sql(t, cols, _STRING_COLUMNS) for t, cols in SOURCE_COLUMNS.items()
)

_CLEAN_COMPETITOR_SQL = f"COALESCE(NULLIF({_title_sql("trim(nome_concorrente, ' ')")}, ''), 'NAO_INFORMADO')"

REJECTED_COMPETITOR_PRICES_QUERY = f"""SELECT * FROM (
  SELECT id_produto, nome_concorrente, preco_concorrente, data_coleta,
         CASE WHEN id_produto IS NULL THEN 'missing_id_produto'
              WHEN {_CLEAN_COMPETITOR_SQL} = 'NAO_INFORMADO' THEN 'missing_concorrente'
              WHEN data_coleta IS NULL THEN 'missing_data_coleta'
              WHEN preco_concorrente IS NULL OR CAST(preco_concorrente AS DECIMAL(10,2)) <= 0 THEN 'bad_preco' END AS reason
  FROM preco_competidores) r WHERE reason IS NOT NULL"""

COMPETITOR_NAME_VARIANTS_QUERY = f"""SELECT raw_name, clean_name,
       CASE WHEN clean_name <> 'NAO_INFORMADO' THEN md5(lower(clean_name)) END AS concorrente_key, rows, valid_rows
FROM (
  SELECT nome_concorrente AS raw_name, any_value({_CLEAN_COMPETITOR_SQL}) AS clean_name, CAST(count(*) AS BIGINT) AS rows,
         CAST(count(*) FILTER (WHERE id_produto IS NOT NULL AND {_CLEAN_COMPETITOR_SQL} <> 'NAO_INFORMADO'
                               AND data_coleta IS NOT NULL AND CAST(preco_concorrente AS DECIMAL(10,2)) > 0) AS BIGINT) AS valid_rows
  FROM preco_competidores GROUP BY nome_concorrente) t"""
