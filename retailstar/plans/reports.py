"""Report rollups over the facts and marts: sales KPIs and seasonality, customer
distributions, price positions and the executive summary.

Rollups that need a dimension attribute aggregate the fact on the dimension key first
and join the (much smaller) result, so the join never sees raw fact rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions import ratio
from retailstar.functions.calendar import weekday_name, weekday_number
from retailstar.operators import global_rank, top_n
from retailstar.plans.marts import MARTS_SQL, customer_rank_order, sales_measures

# ---------------------------------------------------------------- sales


def sales_kpis(fct_vendas: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row of headline figures for sales dated ``start`` to ``end`` inclusive;
    zeros (and a NULL average) when no sale falls in the range."""
    in_range = fct_vendas.where(F.col("data_venda").between(F.lit(start), F.lit(end)))
    agg = in_range.agg(
        F.sum("receita_total").alias("r"),
        F.sum("quantidade").cast("bigint").alias("q"),
        F.count("id_venda").alias("n"),
        F.count_distinct("id_cliente").alias("c"),
    )
    return agg.select(
        F.coalesce("r", F.lit(0).cast("decimal(31,2)")).alias("receita_total"),
        F.coalesce("q", F.lit(0).cast("bigint")).alias("quantidade_total"),
        F.col("n").alias("total_vendas"),
        F.col("c").alias("total_clientes"),
        ratio("r", "n").alias("ticket_medio"),
    )


def daily_sales_kpis(fct_vendas: DataFrame) -> DataFrame:
    """Revenue, units, sales, distinct customers and average sale per day."""
    agg = fct_vendas.groupBy("data_venda").agg(*sales_measures(), F.count_distinct("id_cliente").alias("total_clientes"))
    return agg.select(
        "data_venda", "receita_total", "quantidade_total", "total_vendas", "total_clientes",
        ratio("receita_total", "total_vendas").alias("ticket_medio"),
    )


def seasonality_by_hour(fct_vendas: DataFrame) -> DataFrame:
    agg = fct_vendas.groupBy("hora_venda").agg(*sales_measures())
    return agg.select(
        "hora_venda", "receita_total", "quantidade_total", "total_vendas",
        ratio("receita_total", "total_vendas").alias("ticket_medio"),
    )


def _by_date(fct_vendas: DataFrame, *extra: str) -> DataFrame:
    """Measures per sale date (and ``extra`` keys): the date attributes are computed on
    this much smaller result."""
    return fct_vendas.groupBy("data_venda", *extra).agg(*sales_measures())


def _rollup(df: DataFrame, keys: list[Column]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("receita_total").cast("decimal(31,2)").alias("receita_total"),
        F.sum("quantidade_total").cast("bigint").alias("quantidade_total"),
        F.sum("total_vendas").cast("bigint").alias("total_vendas"),
    )


def seasonality_by_weekday(fct_vendas: DataFrame) -> DataFrame:
    d = F.col("data_venda")
    agg = _rollup(_by_date(fct_vendas), [weekday_number(d).alias("dia_semana"), weekday_name(d).alias("dia_semana_nome")])
    return agg.select(
        "dia_semana", "dia_semana_nome", "receita_total", "quantidade_total", "total_vendas",
        ratio("receita_total", "total_vendas").alias("ticket_medio"),
    )


def seasonality_weekday_hour(fct_vendas: DataFrame) -> DataFrame:
    d = F.col("data_venda")
    agg = _rollup(
        _by_date(fct_vendas, "hora_venda"),
        [weekday_number(d).alias("dia_semana"), weekday_name(d).alias("dia_semana_nome"), F.col("hora_venda")],
    )
    return agg.select("dia_semana", "dia_semana_nome", "hora_venda", "receita_total", "quantidade_total", "total_vendas")


def revenue_by_channel_day(fct_vendas: DataFrame) -> DataFrame:
    agg = fct_vendas.groupBy("data_venda", "canal_venda").agg(
        *sales_measures(), F.count_distinct("id_cliente").alias("total_clientes")
    )
    return agg.select("data_venda", "canal_venda", "receita_total", "quantidade_total", "total_vendas", "total_clientes")


def sales_band_by_month(silver_vendas: DataFrame) -> DataFrame:
    agg = silver_vendas.groupBy("ano_venda", "mes_venda", "faixa_preco").agg(*sales_measures())
    return agg.select("ano_venda", "mes_venda", "faixa_preco", "total_vendas", "receita_total", "quantidade_total")


def monthly_revenue_by_category(fct_vendas: DataFrame, dim_produtos: DataFrame) -> DataFrame:
    """Revenue, units and sales per calendar month and product category. Sales are
    summed per product and month before the product join."""
    d = F.col("data_venda")
    per_product = fct_vendas.groupBy("id_produto", F.year(d).alias("ano"), F.month(d).alias("mes")).agg(*sales_measures())
    joined = per_product.join(dim_produtos.select("id_produto", "categoria"), "id_produto", "left")
    agg = _rollup(joined, [F.col("ano"), F.col("mes"), F.col("categoria")])
    return agg.select("ano", "mes", "categoria", "receita_total", "quantidade_total", "total_vendas")


# ---------------------------------------------------------------- customers


def segment_summary(segments: DataFrame) -> DataFrame:
    agg = segments.groupBy("segmento_cliente").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
        F.sum("total_compras").cast("bigint").alias("total_compras"),
    )
    return agg.select(
        "segmento_cliente", "clientes", "receita_total", "total_compras",
        ratio("receita_total", "total_compras").alias("ticket_medio"),
    )


def top_customers(segments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-revenue customers; equal revenue by customer id, as in the rank."""
    head = top_n(segments, customer_rank_order(), n, "ranking_receita")
    return head.select(
        "ranking_receita", "cliente_id", "nome_cliente", "estado", "receita_total", "total_compras", "segmento_cliente"
    )


def customers_by_state(segments: DataFrame) -> DataFrame:
    return segments.groupBy("estado").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(F.col("segmento_cliente") == "VIP").alias("clientes_vip"),
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
    )


def customer_state_segment_matrix(segments: DataFrame) -> DataFrame:
    return segments.groupBy("estado", "segmento_cliente").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
    )


def customer_registrations_by_month(silver_clientes: DataFrame, fct_vendas: DataFrame) -> DataFrame:
    """Current customers per registration month, and how many of them bought.

    Buyers are the distinct customer ids of the fact (one row per id after a
    map-side combined distinct), joined to the customers on their unique id."""
    buyers = fct_vendas.select("id_cliente").distinct().withColumn("_bought", F.lit(1))
    joined = silver_clientes.select("id_cliente", "data_cadastro").join(buyers, "id_cliente", "left")
    d = F.col("data_cadastro")
    return joined.groupBy(F.year(d).alias("ano"), F.month(d).alias("mes")).agg(
        F.count(F.lit(1)).alias("clientes"), F.count("_bought").alias("compradores")
    )


# ---------------------------------------------------------------- pricing


def _mean_gap() -> Column:
    return F.avg("diferenca_percentual_vs_media")


def price_position_by_class(pricing: DataFrame) -> DataFrame:
    return pricing.groupBy("classificacao_preco").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
        _mean_gap().alias("media_diferenca_vs_media"),
    )


def price_position_by_category(pricing: DataFrame) -> DataFrame:
    cls = F.col("classificacao_preco")
    return pricing.groupBy("categoria").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.count_if(cls == "MAIS_CARO_QUE_TODOS").alias("mais_caros"),
        F.count_if(cls == "MAIS_BARATO_QUE_TODOS").alias("mais_baratos"),
        F.count_if(cls == "SEM_DADOS").alias("sem_dados"),
        F.sum("receita_total").cast("decimal(38,2)").alias("receita_total"),
        _mean_gap().alias("media_diferenca_vs_media"),
    )


def price_alerts(pricing: DataFrame, min_gap_pct: float = 5.0) -> DataFrame:
    """Products dearer than every competitor by at least ``min_gap_pct`` over the
    cheapest, numbered by revenue at stake (ties by product id)."""
    alerts = pricing.where(
        (F.col("classificacao_preco") == "MAIS_CARO_QUE_TODOS")
        & (F.col("diferenca_percentual_vs_minimo") >= F.lit(float(min_gap_pct)))
    )
    ranked = global_rank(alerts, [F.desc("receita_total"), F.asc("produto_id")], "posicao")
    return ranked.select(
        "posicao", "produto_id", "nome_produto", "categoria", "nosso_preco", "preco_minimo_concorrentes",
        "diferenca_percentual_vs_minimo", "receita_total",
    )


def top_products_by_revenue(pricing: DataFrame, n: int = 20) -> DataFrame:
    head = top_n(pricing, [F.desc("receita_total"), F.asc("produto_id")], n, "posicao")
    return head.select("posicao", "produto_id", "nome_produto", "receita_total", "quantidade_total", "classificacao_preco")


def category_price_band_mix(dim_produtos: DataFrame) -> DataFrame:
    return dim_produtos.groupBy("categoria", "faixa_preco", "status_cadastro").agg(
        F.count(F.lit(1)).alias("produtos"),
        F.count("preco_atual").alias("com_preco"),
        ratio(F.sum("preco_atual"), F.count("preco_atual")).alias("preco_medio"),
    )


# ---------------------------------------------------------------- executive summary


def _pct(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, (part * F.lit(100)).cast("double") / whole.cast("double"))


def _long(area: str, agg: DataFrame, metrics: list[tuple[str, Column]]) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in metrics])
    return agg.select(F.explode(rows).alias("r")).select(
        F.lit(area).alias("area"), F.col("r.metric").alias("metric"), F.col("r.value").alias("value")
    )


def executive_summary(sales_hourly: DataFrame, segments: DataFrame, pricing: DataFrame) -> DataFrame:
    """Nine headline figures of the sales, customer and pricing areas as
    ``(area, metric, value)``; a ratio over zero is NULL."""
    s = sales_hourly.agg(F.sum("receita_total").alias("r"), F.sum("total_vendas").alias("n"))
    c = segments.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("segmento_cliente") == "VIP").alias("vip"),
        F.sum(F.when(F.col("segmento_cliente") == "VIP", F.col("receita_total"))).alias("vip_r"),
        F.sum("receita_total").alias("r"),
    )
    dear = F.col("classificacao_preco") == "MAIS_CARO_QUE_TODOS"
    p = pricing.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(dear).alias("dear"),
        F.sum(F.when(dear, F.col("receita_total"))).alias("dear_r"),
        F.sum("receita_total").alias("r"),
    )
    parts = [
        _long("vendas", s, [("receita_total", F.col("r")), ("total_vendas", F.col("n")), ("ticket_medio", ratio("r", "n"))]),
        _long(
            "clientes",
            c,
            [("clientes", F.col("n")), ("clientes_vip", F.col("vip")), ("receita_vip_pct", _pct(F.coalesce("vip_r", F.lit(0)), F.col("r")))],
        ),
        _long(
            "pricing",
            p,
            [
                ("produtos", F.col("n")),
                ("produtos_mais_caros", F.col("dear")),
                ("receita_mais_caros_pct", _pct(F.coalesce("dear_r", F.lit(0)), F.col("r"))),
            ],
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MEASURES_SQL = """CAST(sum(receita_total) AS DECIMAL(31,2)) AS receita_total,
         CAST(sum(quantidade) AS BIGINT) AS quantidade_total, CAST(count(*) AS BIGINT) AS total_vendas"""

SALES_KPIS_QUERY = f"""WITH {MARTS_SQL}
SELECT CAST(COALESCE(sum(receita_total), 0) AS DECIMAL(31,2)) AS receita_total,
       CAST(COALESCE(sum(quantidade), 0) AS BIGINT) AS quantidade_total,
       CAST(count(*) AS BIGINT) AS total_vendas, CAST(count(DISTINCT id_cliente) AS BIGINT) AS total_clientes,
       CASE WHEN count(*) > 0 THEN CAST(sum(receita_total) AS DOUBLE) / count(*) END AS ticket_medio
FROM fct_vendas WHERE data_venda BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"""

DAILY_SALES_KPIS_QUERY = f"""WITH {MARTS_SQL}
SELECT data_venda, {_MEASURES_SQL}, CAST(count(DISTINCT id_cliente) AS BIGINT) AS total_clientes,
       CAST(sum(receita_total) AS DOUBLE) / count(*) AS ticket_medio
FROM fct_vendas GROUP BY data_venda"""

SEASONALITY_BY_HOUR_QUERY = f"""WITH {MARTS_SQL}
SELECT hora_venda, {_MEASURES_SQL}, CAST(sum(receita_total) AS DOUBLE) / count(*) AS ticket_medio
FROM fct_vendas GROUP BY hora_venda"""

SEASONALITY_BY_WEEKDAY_QUERY = f"""WITH {MARTS_SQL}
SELECT d.dia_semana, d.dia_semana_nome,
       CAST(sum(f.receita_total) AS DECIMAL(31,2)) AS receita_total,
       CAST(sum(f.quantidade) AS BIGINT) AS quantidade_total, CAST(count(*) AS BIGINT) AS total_vendas,
       CAST(sum(f.receita_total) AS DOUBLE) / count(*) AS ticket_medio
FROM fct_vendas f JOIN dim_datas d ON f.data_venda = d.data GROUP BY d.dia_semana, d.dia_semana_nome"""

SEASONALITY_WEEKDAY_HOUR_QUERY = f"""WITH {MARTS_SQL}
SELECT d.dia_semana, d.dia_semana_nome, f.hora_venda,
       CAST(sum(f.receita_total) AS DECIMAL(31,2)) AS receita_total,
       CAST(sum(f.quantidade) AS BIGINT) AS quantidade_total, CAST(count(*) AS BIGINT) AS total_vendas
FROM fct_vendas f JOIN dim_datas d ON f.data_venda = d.data GROUP BY d.dia_semana, d.dia_semana_nome, f.hora_venda"""

REVENUE_BY_CHANNEL_DAY_QUERY = f"""WITH {MARTS_SQL}
SELECT data_venda, canal_venda, {_MEASURES_SQL}, CAST(count(DISTINCT id_cliente) AS BIGINT) AS total_clientes
FROM fct_vendas GROUP BY data_venda, canal_venda"""

SALES_BAND_BY_MONTH_QUERY = f"""WITH {MARTS_SQL}
SELECT ano_venda, mes_venda, faixa_preco, CAST(count(*) AS BIGINT) AS total_vendas,
       CAST(sum(receita_total) AS DECIMAL(31,2)) AS receita_total, CAST(sum(quantidade) AS BIGINT) AS quantidade_total
FROM silver_vendas GROUP BY ano_venda, mes_venda, faixa_preco"""

MONTHLY_REVENUE_BY_CATEGORY_QUERY = f"""WITH {MARTS_SQL}
SELECT CAST(year(f.data_venda) AS INTEGER) AS ano, CAST(month(f.data_venda) AS INTEGER) AS mes, p.categoria,
       CAST(sum(f.receita_total) AS DECIMAL(31,2)) AS receita_total,
       CAST(sum(f.quantidade) AS BIGINT) AS quantidade_total, CAST(count(*) AS BIGINT) AS total_vendas
FROM fct_vendas f LEFT JOIN dim_produtos p ON f.id_produto = p.id_produto GROUP BY 1, 2, 3"""

SEGMENT_SUMMARY_QUERY = f"""WITH {MARTS_SQL}
SELECT segmento_cliente, CAST(count(*) AS BIGINT) AS clientes, CAST(sum(receita_total) AS DECIMAL(38,2)) AS receita_total,
       CAST(sum(total_compras) AS BIGINT) AS total_compras,
       CAST(sum(receita_total) AS DOUBLE) / sum(total_compras) AS ticket_medio
FROM clientes_segmentacao GROUP BY segmento_cliente"""

TOP_CUSTOMERS_QUERY = f"""WITH {MARTS_SQL}
SELECT ranking_receita, cliente_id, nome_cliente, estado, receita_total, total_compras, segmento_cliente
FROM clientes_segmentacao WHERE ranking_receita <= 10"""

CUSTOMERS_BY_STATE_QUERY = f"""WITH {MARTS_SQL}
SELECT estado, CAST(count(*) AS BIGINT) AS clientes,
       CAST(count(*) FILTER (WHERE segmento_cliente = 'VIP') AS BIGINT) AS clientes_vip,
       CAST(sum(receita_total) AS DECIMAL(38,2)) AS receita_total
FROM clientes_segmentacao GROUP BY estado"""

CUSTOMER_STATE_SEGMENT_MATRIX_QUERY = f"""WITH {MARTS_SQL}
SELECT estado, segmento_cliente, CAST(count(*) AS BIGINT) AS clientes,
       CAST(sum(receita_total) AS DECIMAL(38,2)) AS receita_total
FROM clientes_segmentacao GROUP BY estado, segmento_cliente"""

CUSTOMER_REGISTRATIONS_BY_MONTH_QUERY = f"""WITH {MARTS_SQL}
SELECT CAST(year(c.data_cadastro) AS INTEGER) AS ano, CAST(month(c.data_cadastro) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS clientes,
       CAST(count(*) FILTER (WHERE c.id_cliente IN (SELECT id_cliente FROM fct_vendas)) AS BIGINT) AS compradores
FROM silver_clientes c GROUP BY 1, 2"""

PRICE_POSITION_BY_CLASS_QUERY = f"""WITH {MARTS_SQL}
SELECT classificacao_preco, CAST(count(*) AS BIGINT) AS produtos,
       CAST(sum(receita_total) AS DECIMAL(38,2)) AS receita_total,
       avg(diferenca_percentual_vs_media) AS media_diferenca_vs_media
FROM precos_competitividade GROUP BY classificacao_preco"""

PRICE_POSITION_BY_CATEGORY_QUERY = f"""WITH {MARTS_SQL}
SELECT categoria, CAST(count(*) AS BIGINT) AS produtos,
       CAST(count(*) FILTER (WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS') AS BIGINT) AS mais_caros,
       CAST(count(*) FILTER (WHERE classificacao_preco = 'MAIS_BARATO_QUE_TODOS') AS BIGINT) AS mais_baratos,
       CAST(count(*) FILTER (WHERE classificacao_preco = 'SEM_DADOS') AS BIGINT) AS sem_dados,
       CAST(sum(receita_total) AS DECIMAL(38,2)) AS receita_total,
       avg(diferenca_percentual_vs_media) AS media_diferenca_vs_media
FROM precos_competitividade GROUP BY categoria"""

PRICE_ALERTS_QUERY = f"""WITH {MARTS_SQL}
SELECT CAST(row_number() OVER (ORDER BY receita_total DESC, produto_id ASC) AS BIGINT) AS posicao,
       produto_id, nome_produto, categoria, nosso_preco, preco_minimo_concorrentes,
       diferenca_percentual_vs_minimo, receita_total
FROM precos_competitividade
WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS' AND diferenca_percentual_vs_minimo >= 5"""

TOP_PRODUCTS_BY_REVENUE_QUERY = f"""WITH {MARTS_SQL}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY receita_total DESC, produto_id ASC) AS BIGINT) AS posicao,
         produto_id, nome_produto, receita_total, quantidade_total, classificacao_preco
  FROM precos_competitividade) t WHERE posicao <= 20"""

CATEGORY_PRICE_BAND_MIX_QUERY = f"""WITH {MARTS_SQL}
SELECT categoria, faixa_preco, status_cadastro, CAST(count(*) AS BIGINT) AS produtos,
       CAST(count(preco_atual) AS BIGINT) AS com_preco,
       CASE WHEN count(preco_atual) > 0 THEN CAST(sum(preco_atual) AS DOUBLE) / count(preco_atual) END AS preco_medio
FROM dim_produtos GROUP BY categoria, faixa_preco, status_cadastro"""

EXECUTIVE_SUMMARY_QUERY = f"""WITH {MARTS_SQL},
s AS (SELECT sum(receita_total) AS r, sum(total_vendas) AS n FROM vendas_temporais),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE segmento_cliente = 'VIP') AS vip,
             COALESCE(sum(receita_total) FILTER (WHERE segmento_cliente = 'VIP'), 0) AS vip_r,
             sum(receita_total) AS r FROM clientes_segmentacao),
p AS (SELECT count(*) AS n, count(*) FILTER (WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS') AS dear,
             COALESCE(sum(receita_total) FILTER (WHERE classificacao_preco = 'MAIS_CARO_QUE_TODOS'), 0) AS dear_r,
             sum(receita_total) AS r FROM precos_competitividade)
SELECT 'vendas' AS area, 'receita_total' AS metric, CAST(r AS DOUBLE) AS value FROM s
UNION ALL SELECT 'vendas', 'total_vendas', CAST(n AS DOUBLE) FROM s
UNION ALL SELECT 'vendas', 'ticket_medio', CASE WHEN n <> 0 THEN CAST(r AS DOUBLE) / CAST(n AS DOUBLE) END FROM s
UNION ALL SELECT 'clientes', 'clientes', CAST(n AS DOUBLE) FROM c
UNION ALL SELECT 'clientes', 'clientes_vip', CAST(vip AS DOUBLE) FROM c
UNION ALL SELECT 'clientes', 'receita_vip_pct', CASE WHEN r <> 0 THEN CAST(vip_r * 100 AS DOUBLE) / CAST(r AS DOUBLE) END FROM c
UNION ALL SELECT 'pricing', 'produtos', CAST(n AS DOUBLE) FROM p
UNION ALL SELECT 'pricing', 'produtos_mais_caros', CAST(dear AS DOUBLE) FROM p
UNION ALL SELECT 'pricing', 'receita_mais_caros_pct', CASE WHEN r <> 0 THEN CAST(dear_r * 100 AS DOUBLE) / CAST(r AS DOUBLE) END FROM p"""


# ---------------------------------------------------------------- retention


def customer_repeat_purchase_rate(silver_clientes: DataFrame, fct_vendas: DataFrame) -> DataFrame:
    """Per registration cohort (calendar year and month of ``data_cadastro``; NULL dates
    form one cohort): current customers, buyers, repeat buyers (sales in two or more
    calendar months) and the repeat rate among buyers.

    Sales collapse to distinct (customer, month) pairs, then to one row per customer,
    before the join with the customers."""
    d = F.col("data_venda")
    months = fct_vendas.select("id_cliente", F.year(d).alias("y"), F.month(d).alias("m")).distinct()
    per_customer = months.groupBy("id_cliente").agg(F.count(F.lit(1)).alias("_months"))
    joined = silver_clientes.select("id_cliente", "data_cadastro").join(per_customer, "id_cliente", "left")
    c = F.col("data_cadastro")
    agg = joined.groupBy(F.year(c).alias("ano"), F.month(c).alias("mes")).agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count("_months").alias("compradores"),
        F.count_if(F.col("_months") >= 2).alias("recorrentes"),
    )
    return agg.select("ano", "mes", "clientes", "compradores", "recorrentes", ratio("recorrentes", "compradores").alias("taxa_recorrencia"))


CUSTOMER_REPEAT_PURCHASE_RATE_QUERY = f"""WITH {MARTS_SQL},
m AS (SELECT id_cliente, count(DISTINCT (year(data_venda), month(data_venda))) AS months FROM fct_vendas GROUP BY id_cliente)
SELECT CAST(year(c.data_cadastro) AS INTEGER) AS ano, CAST(month(c.data_cadastro) AS INTEGER) AS mes,
       CAST(count(*) AS BIGINT) AS clientes, CAST(count(m.months) AS BIGINT) AS compradores,
       CAST(count(*) FILTER (WHERE m.months >= 2) AS BIGINT) AS recorrentes,
       CASE WHEN count(m.months) > 0 THEN CAST(count(*) FILTER (WHERE m.months >= 2) AS DOUBLE) / count(m.months) END
         AS taxa_recorrencia
FROM silver_clientes c LEFT JOIN m ON c.id_cliente = m.id_cliente
GROUP BY 1, 2"""
