"""The three marts: sales by hour, customer segments and price competitiveness.

Measures are aggregated on the fact's key first and only then joined to the
dimension, whose key is unique, so joins never fan out and a hot key is combined
map-side before any shuffle. Averages are exact sums divided once, as doubles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_PARAMS, Params
from retailstar.functions import band, pct_diff, ratio
from retailstar.functions.calendar import weekday_name
from retailstar.operators import global_rank
from retailstar.plans.star import STAR_SQL

PRICE_CLASSES = (
    "SEM_DADOS",
    "MAIS_CARO_QUE_TODOS",
    "MAIS_BARATO_QUE_TODOS",
    "ACIMA_DA_MEDIA",
    "ABAIXO_DA_MEDIA",
    "NA_MEDIA",
)
SEGMENTS = ("VIP", "TOP_TIER", "REGULAR")


def sales_measures() -> list[Column]:
    """Revenue, units and sales of fact rows (one row per sale)."""
    return [
        F.sum("receita_total").alias("receita_total"),
        F.sum("quantidade").cast("bigint").alias("quantidade_total"),
        F.count("id_venda").alias("total_vendas"),
    ]


def sales_by_hour(fct_vendas: DataFrame) -> DataFrame:
    """Revenue, units, sales, distinct customers and average sale per date and hour.

    Calendar columns are the date dimension's attributes of ``data_venda``. The
    dimension holds every sale date by construction and its attributes are functions
    of the date, so they are computed with the same column functions after the
    aggregation instead of joining the dimension.
    """
    agg = fct_vendas.groupBy("data_venda", "hora_venda").agg(
        *sales_measures(), F.count_distinct("id_cliente").alias("total_clientes_unicos")
    )
    d = F.col("data_venda")
    return agg.select(
        "data_venda",
        F.year(d).alias("ano_venda"),
        F.month(d).alias("mes_venda"),
        F.dayofmonth(d).alias("dia_venda"),
        weekday_name(d).alias("dia_da_semana"),
        "hora_venda",
        "receita_total",
        "quantidade_total",
        "total_vendas",
        "total_clientes_unicos",
        ratio("receita_total", "total_vendas").alias("ticket_medio"),
    )


def segment(revenue: Column, params: Params) -> Column:
    return band(
        revenue,
        [(revenue >= F.lit(params.vip_threshold), "VIP"), (revenue >= F.lit(params.top_tier_threshold), "TOP_TIER")],
        "REGULAR",
    )


def customer_segments(
    fct_vendas: DataFrame,
    dim_clientes: DataFrame,
    params: Params = DEFAULT_PARAMS,
    cutoff: dt.date | None = None,
    ranked: bool = True,
) -> DataFrame:
    """Revenue, purchases, average sale, first and last purchase, segment and global
    revenue rank of each customer with sales (on or before ``cutoff`` when given).

    Customers missing from the dimension keep their id with NULL name and state.
    Rollups that do not need the rank pass ``ranked=False`` and skip its sort.
    """
    cutoff = cutoff if cutoff is not None else params.segment_cutoff
    sales = fct_vendas if cutoff is None else fct_vendas.where(F.col("data_venda") <= F.lit(cutoff))
    per_customer = sales.groupBy(F.col("id_cliente").alias("cliente_id")).agg(
        F.sum("receita_total").alias("receita_total"),
        F.count("id_venda").alias("total_compras"),
        F.min("data_venda").alias("primeira_compra"),
        F.max("data_venda").alias("ultima_compra"),
    )
    names = dim_clientes.select(F.col("id_cliente").alias("cliente_id"), "nome_cliente", "estado")
    joined = per_customer.join(names, on="cliente_id", how="left").select(
        "cliente_id",
        "nome_cliente",
        "estado",
        "receita_total",
        "total_compras",
        ratio("receita_total", "total_compras").alias("ticket_medio"),
        "primeira_compra",
        "ultima_compra",
        segment(F.col("receita_total"), params).alias("segmento_cliente"),
    )
    if not ranked:
        return joined
    return global_rank(joined, customer_rank_order(), "ranking_receita")


def customer_rank_order() -> list[Column]:
    """Revenue descending, equal revenue by customer id ascending (as text)."""
    return [F.desc("receita_total"), F.asc("cliente_id")]


def price_class(own: Column, n: Column, total: Column, lo: Column, hi: Column) -> Column:
    """Six-way class; comparisons with the mean are exact (``own * n`` against the sum)."""
    scaled = own * n
    return (
        F.when(own.isNull() | total.isNull(), "SEM_DADOS")
        .when(own > hi, "MAIS_CARO_QUE_TODOS")
        .when(own < lo, "MAIS_BARATO_QUE_TODOS")
        .when(scaled > total, "ACIMA_DA_MEDIA")
        .when(scaled < total, "ABAIXO_DA_MEDIA")
        .otherwise("NA_MEDIA")
    )


def price_competitiveness(dim_produtos: DataFrame, fct_precos: DataFrame, fct_vendas: DataFrame) -> DataFrame:
    """Each product's list price against all its competitor observations, with its
    sales totals. Every product of the dimension has a row."""
    prices = fct_precos.groupBy("id_produto").agg(
        F.sum("preco_concorrente").alias("_sum"),
        F.count("preco_concorrente").alias("_n"),
        F.min("preco_concorrente").alias("preco_minimo_concorrentes"),
        F.max("preco_concorrente").alias("preco_maximo_concorrentes"),
        F.count_distinct("concorrente_key").alias("_competitors"),
    )
    sales = fct_vendas.groupBy("id_produto").agg(
        F.sum("receita_total").alias("_revenue"), F.sum("quantidade").cast("bigint").alias("_units")
    )
    joined = dim_produtos.join(prices, "id_produto", "left").join(sales, "id_produto", "left")
    own, n, total = F.col("preco_atual"), F.col("_n"), F.col("_sum")
    lo, hi = F.col("preco_minimo_concorrentes"), F.col("preco_maximo_concorrentes")
    mean = ratio(total, n)
    gap_vs_mean = F.when(total != 0, ((own * n - total) * F.lit(100)).cast("double") / total.cast("double"))
    return joined.select(
        F.col("id_produto").alias("produto_id"),
        "nome_produto",
        "categoria",
        "marca",
        own.alias("nosso_preco"),
        mean.alias("preco_medio_concorrentes"),
        "preco_minimo_concorrentes",
        "preco_maximo_concorrentes",
        F.coalesce(F.col("_competitors"), F.lit(0)).cast("bigint").alias("total_concorrentes"),
        mean.isNull().alias("sem_dados_concorrente"),
        gap_vs_mean.alias("diferenca_percentual_vs_media"),
        pct_diff(own, lo).alias("diferenca_percentual_vs_minimo"),
        price_class(own, n, total, lo, hi).alias("classificacao_preco"),
        F.coalesce(F.col("_revenue"), F.lit(0).cast("decimal(31,2)")).alias("receita_total"),
        F.coalesce(F.col("_units"), F.lit(0).cast("bigint")).alias("quantidade_total"),
    )


# ---------------------------------------------------------------- display order
# Published tables promise no row order; these give the order the marts are read in.
# Each is a range-partitioned sort, so no task holds the whole table.


def sales_by_hour_display(df: DataFrame) -> DataFrame:
    """Newest date first, hours in ascending order within a date."""
    return df.orderBy(F.desc("data_venda"), F.asc("hora_venda"))


def customer_segments_display(df: DataFrame) -> DataFrame:
    """Highest revenue first (the rank order)."""
    return df.orderBy(*customer_rank_order())


def price_competitiveness_display(df: DataFrame) -> DataFrame:
    """Largest gap over the competitors' mean first; products without a gap last."""
    return df.orderBy(F.desc_nulls_last("diferenca_percentual_vs_media"), F.asc("produto_id"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_BY_HOUR_SQL = """vendas_temporais AS (
  SELECT f.data_venda, d.ano AS ano_venda, d.mes AS mes_venda, d.dia AS dia_venda,
         d.dia_semana_nome AS dia_da_semana, f.hora_venda,
         CAST(sum(f.receita_total) AS DECIMAL(31,2)) AS receita_total,
         CAST(sum(f.quantidade) AS BIGINT) AS quantidade_total,
         CAST(count(DISTINCT f.id_venda) AS BIGINT) AS total_vendas,
         CAST(count(DISTINCT f.id_cliente) AS BIGINT) AS total_clientes_unicos,
         CAST(sum(f.receita_total) AS DOUBLE) / count(DISTINCT f.id_venda) AS ticket_medio
  FROM fct_vendas f LEFT JOIN dim_datas d ON f.data_venda = d.data
  GROUP BY f.data_venda, d.ano, d.mes, d.dia, d.dia_semana_nome, f.hora_venda)"""


def customer_segments_sql(cutoff: str | None = None, vip: int = 10000, top: int = 5000) -> str:
    where = f"WHERE f.data_venda <= DATE '{cutoff}'" if cutoff else ""
    return f"""clientes_segmentacao AS (
  SELECT cliente_id, nome_cliente, estado, receita_total, total_compras, ticket_medio, primeira_compra,
         ultima_compra,
         CASE WHEN receita_total >= {vip} THEN 'VIP' WHEN receita_total >= {top} THEN 'TOP_TIER' ELSE 'REGULAR' END AS segmento_cliente,
         CAST(row_number() OVER (ORDER BY receita_total DESC, cliente_id ASC) AS BIGINT) AS ranking_receita
  FROM (
    SELECT f.id_cliente AS cliente_id, c.nome_cliente, c.estado,
           CAST(sum(f.receita_total) AS DECIMAL(31,2)) AS receita_total,
           CAST(count(DISTINCT f.id_venda) AS BIGINT) AS total_compras,
           CAST(sum(f.receita_total) AS DOUBLE) / count(DISTINCT f.id_venda) AS ticket_medio,
           min(f.data_venda) AS primeira_compra, max(f.data_venda) AS ultima_compra
    FROM fct_vendas f LEFT JOIN dim_clientes c ON f.id_cliente = c.id_cliente
    {where}
    GROUP BY f.id_cliente, c.nome_cliente, c.estado) a)"""


PRICE_COMPETITIVENESS_SQL = """precos_competitividade AS (
  SELECT p.id_produto AS produto_id, p.nome_produto, p.categoria, p.marca, p.preco_atual AS nosso_preco,
         CAST(s.total AS DOUBLE) / s.n AS preco_medio_concorrentes,
         s.lo AS preco_minimo_concorrentes, s.hi AS preco_maximo_concorrentes,
         CAST(COALESCE(s.competitors, 0) AS BIGINT) AS total_concorrentes,
         s.total IS NULL AS sem_dados_concorrente,
         CASE WHEN s.total <> 0 THEN CAST((p.preco_atual * s.n - s.total) * 100 AS DOUBLE) / CAST(s.total AS DOUBLE) END
           AS diferenca_percentual_vs_media,
         CASE WHEN s.lo <> 0 THEN CAST((p.preco_atual - s.lo) * 100 AS DOUBLE) / CAST(s.lo AS DOUBLE) END
           AS diferenca_percentual_vs_minimo,
         CASE WHEN p.preco_atual IS NULL OR s.total IS NULL THEN 'SEM_DADOS'
              WHEN p.preco_atual > s.hi THEN 'MAIS_CARO_QUE_TODOS'
              WHEN p.preco_atual < s.lo THEN 'MAIS_BARATO_QUE_TODOS'
              WHEN p.preco_atual * s.n > s.total THEN 'ACIMA_DA_MEDIA'
              WHEN p.preco_atual * s.n < s.total THEN 'ABAIXO_DA_MEDIA'
              ELSE 'NA_MEDIA' END AS classificacao_preco,
         CAST(COALESCE(v.receita, 0) AS DECIMAL(31,2)) AS receita_total,
         CAST(COALESCE(v.unidades, 0) AS BIGINT) AS quantidade_total
  FROM dim_produtos p
  LEFT JOIN (SELECT id_produto, sum(preco_concorrente) AS total, count(preco_concorrente) AS n,
                    min(preco_concorrente) AS lo, max(preco_concorrente) AS hi,
                    count(DISTINCT concorrente_key) AS competitors
             FROM fct_precos GROUP BY id_produto) s ON p.id_produto = s.id_produto
  LEFT JOIN (SELECT id_produto, sum(receita_total) AS receita, sum(quantidade) AS unidades
             FROM fct_vendas GROUP BY id_produto) v ON p.id_produto = v.id_produto)"""

MARTS_SQL = ",".join(
    [STAR_SQL, SALES_BY_HOUR_SQL, customer_segments_sql(), PRICE_COMPETITIVENESS_SQL]
)

SALES_BY_HOUR_QUERY = f"WITH {MARTS_SQL} SELECT * FROM vendas_temporais"
CUSTOMER_SEGMENTS_QUERY = f"WITH {MARTS_SQL} SELECT * FROM clientes_segmentacao"
CUSTOMER_SEGMENTS_AS_OF_QUERY = (
    f"WITH {STAR_SQL}, {customer_segments_sql('2024-12-31')} SELECT * FROM clientes_segmentacao"
)
PRICE_COMPETITIVENESS_QUERY = f"WITH {MARTS_SQL} SELECT * FROM precos_competitividade"
