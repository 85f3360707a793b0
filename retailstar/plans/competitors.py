"""Competitor price analyses over the cleaned observations: price index, daily
cheapest offer, price changes, latest prices and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.plans.marts import MARTS_SQL


def competitor_price_index(fct_precos: DataFrame, dim_concorrentes: DataFrame, dim_produtos: DataFrame) -> DataFrame:
    """Per competitor: observations, products covered and the mean ratio of its prices
    to our list price (over observations of products priced above 0).

    Observations are summed per competitor and product (exact decimals) before the
    product join, so the join sees one row per pair instead of one per observation."""
    pairs = fct_precos.groupBy("concorrente_key", "id_produto").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("preco_concorrente").alias("_sum")
    )
    priced = pairs.join(dim_produtos.select("id_produto", "preco_atual"), "id_produto", "left")
    has_price = F.col("preco_atual") > 0
    per_comp = priced.groupBy("concorrente_key").agg(
        F.sum("_n").cast("bigint").alias("observacoes"),
        F.count(F.lit(1)).alias("produtos"),
        F.sum(F.when(has_price, F.col("_sum").cast("double") / F.col("preco_atual").cast("double"))).alias("_ratio_sum"),
        F.sum(F.when(has_price, F.col("_n"))).alias("_ratio_n"),
    )
    out = dim_concorrentes.join(per_comp, "concorrente_key", "left")
    return out.select(
        "concorrente_key",
        "nome_concorrente",
        F.coalesce("observacoes", F.lit(0).cast("bigint")).alias("observacoes"),
        F.coalesce("produtos", F.lit(0).cast("bigint")).alias("produtos"),
        F.when(F.col("_ratio_n") > 0, F.col("_ratio_sum") / F.col("_ratio_n").cast("double")).alias("indice_preco"),
    )


def cheapest_competitor_daily(silver_precos: DataFrame, dim_produtos: DataFrame) -> DataFrame:
    """Per product and day: the lowest price, the competitor offering it (smallest name
    on a tie), competitors observed, our list price and whether we were undercut."""
    per_day = silver_precos.groupBy("id_produto", "data_da_coleta").agg(
        F.min(F.struct("preco_concorrente", "nome_concorrente")).alias("_best"),
        F.count(F.lit(1)).alias("concorrentes"),
    )
    joined = per_day.join(dim_produtos.select("id_produto", "preco_atual"), "id_produto", "left")
    low = F.col("_best.preco_concorrente")
    return joined.select(
        "id_produto",
        "data_da_coleta",
        low.alias("menor_preco"),
        F.col("_best.nome_concorrente").alias("concorrente_mais_barato"),
        "concorrentes",
        F.col("preco_atual").alias("nosso_preco"),
        (low < F.col("preco_atual")).alias("abaixo_do_nosso"),
    )


def competitor_price_changes(silver_precos: DataFrame) -> DataFrame:
    """Each change of a competitor's price for a product between consecutive observed
    days. Silver holds one row per product, competitor and day, so a window partition
    holds at most one row per calendar day."""
    w = Window.partitionBy("id_produto", "nome_concorrente").orderBy("data_da_coleta")
    with_prev = silver_precos.select(
        "id_produto",
        "nome_concorrente",
        "data_da_coleta",
        "preco_concorrente",
        F.lag("data_da_coleta").over(w).alias("data_anterior"),
        F.lag("preco_concorrente").over(w).alias("preco_anterior"),
    )
    changed = with_prev.where(F.col("preco_anterior").isNotNull() & (F.col("preco_concorrente") != F.col("preco_anterior")))
    return changed.select(
        "id_produto",
        "nome_concorrente",
        "data_da_coleta",
        "preco_concorrente",
        "data_anterior",
        "preco_anterior",
        (
            ((F.col("preco_concorrente") - F.col("preco_anterior")) * F.lit(100)).cast("double")
            / F.col("preco_anterior").cast("double")
        ).alias("variacao_pct"),
    )


def latest_competitor_prices(silver_precos: DataFrame) -> DataFrame:
    """Each competitor's most recent price for each product, with its days observed."""
    days = silver_precos.groupBy("id_produto", "nome_concorrente").agg(
        F.max(F.struct("data_da_coleta", "data_coleta", "preco_concorrente")).alias("_l"),
        F.count(F.lit(1)).alias("observacoes"),
    )
    return days.select(
        "id_produto",
        "nome_concorrente",
        F.col("_l.preco_concorrente").alias("preco_concorrente"),
        F.col("_l.data_coleta").alias("data_coleta"),
        F.col("_l.data_da_coleta").alias("data_da_coleta"),
        "observacoes",
    )


def competitor_coverage(silver_precos: DataFrame, silver_produtos: DataFrame) -> DataFrame:
    """Per competitor: products, days, observations, first and last collection and
    observed products missing from the catalog."""
    span = silver_precos.groupBy("nome_concorrente").agg(
        F.count_distinct("data_da_coleta").alias("dias"),
        F.count(F.lit(1)).alias("observacoes"),
        F.min("data_da_coleta").alias("primeira_coleta"),
        F.max("data_da_coleta").alias("ultima_coleta"),
    )
    pairs = silver_precos.select("nome_concorrente", "id_produto").distinct()
    status = silver_produtos.select("id_produto", "status_cadastro")
    products = (
        pairs.join(status, "id_produto", "left")
        .groupBy("nome_concorrente")
        .agg(
            F.count(F.lit(1)).alias("produtos"),
            F.count_if(F.col("status_cadastro") == "INFERIDO").alias("produtos_inferidos"),
        )
    )
    return span.join(products, "nome_concorrente", "inner").select(
        "nome_concorrente", "produtos", "dias", "observacoes", "primeira_coleta", "ultima_coleta", "produtos_inferidos"
    )


# ---------------------------------------------------------------- reference SQL (DuckDB)

COMPETITOR_PRICE_INDEX_QUERY = f"""WITH {MARTS_SQL}
SELECT c.concorrente_key, c.nome_concorrente, CAST(count(f.id_produto) AS BIGINT) AS observacoes,
       CAST(count(DISTINCT f.id_produto) AS BIGINT) AS produtos,
       avg(CAST(f.preco_concorrente AS DOUBLE) / CAST(p.preco_atual AS DOUBLE)) FILTER (WHERE p.preco_atual > 0) AS indice_preco
FROM dim_concorrentes c LEFT JOIN fct_precos f ON c.concorrente_key = f.concorrente_key
LEFT JOIN dim_produtos p ON f.id_produto = p.id_produto
GROUP BY c.concorrente_key, c.nome_concorrente"""

CHEAPEST_COMPETITOR_DAILY_QUERY = f"""WITH {MARTS_SQL}
SELECT s.id_produto, s.data_da_coleta, s.menor_preco, s.concorrente_mais_barato, s.concorrentes,
       p.preco_atual AS nosso_preco, s.menor_preco < p.preco_atual AS abaixo_do_nosso
FROM (SELECT id_produto, data_da_coleta, min(preco_concorrente) AS menor_preco,
             arg_min(nome_concorrente, (preco_concorrente, nome_concorrente)) AS concorrente_mais_barato,
             CAST(count(DISTINCT nome_concorrente) AS BIGINT) AS concorrentes
      FROM silver_preco_competidores GROUP BY id_produto, data_da_coleta) s
LEFT JOIN dim_produtos p ON s.id_produto = p.id_produto"""

COMPETITOR_PRICE_CHANGES_QUERY = f"""WITH {MARTS_SQL}
SELECT id_produto, nome_concorrente, data_da_coleta, preco_concorrente, data_anterior, preco_anterior,
       CAST((preco_concorrente - preco_anterior) * 100 AS DOUBLE) / CAST(preco_anterior AS DOUBLE) AS variacao_pct
FROM (SELECT *, lag(data_da_coleta) OVER w AS data_anterior, lag(preco_concorrente) OVER w AS preco_anterior
      FROM silver_preco_competidores
      WINDOW w AS (PARTITION BY id_produto, nome_concorrente ORDER BY data_da_coleta)) t
WHERE preco_anterior IS NOT NULL AND preco_concorrente <> preco_anterior"""

LATEST_COMPETITOR_PRICES_QUERY = f"""WITH {MARTS_SQL}
SELECT id_produto, nome_concorrente, arg_max(preco_concorrente, data_da_coleta) AS preco_concorrente,
       arg_max(data_coleta, data_da_coleta) AS data_coleta, max(data_da_coleta) AS data_da_coleta,
       CAST(count(*) AS BIGINT) AS observacoes
FROM silver_preco_competidores GROUP BY id_produto, nome_concorrente"""

COMPETITOR_COVERAGE_QUERY = f"""WITH {MARTS_SQL}
SELECT s.nome_concorrente, CAST(count(DISTINCT s.id_produto) AS BIGINT) AS produtos,
       CAST(count(DISTINCT s.data_da_coleta) AS BIGINT) AS dias, CAST(count(*) AS BIGINT) AS observacoes,
       min(s.data_da_coleta) AS primeira_coleta, max(s.data_da_coleta) AS ultima_coleta,
       CAST(count(DISTINCT s.id_produto) FILTER (WHERE p.status_cadastro = 'INFERIDO') AS BIGINT) AS produtos_inferidos
FROM silver_preco_competidores s LEFT JOIN silver_produtos p ON s.id_produto = p.id_produto
GROUP BY s.nome_concorrente"""


# ---------------------------------------------------------------- freshness


def stale_competitor_prices(silver_precos: DataFrame, max_age_days: int = 30) -> DataFrame:
    """Competitor and product pairs whose latest valid observation is more than
    ``max_age_days`` older than the newest observation in the data: scrapers that
    stopped or products a competitor dropped.

    The newest observation date is a one-row aggregate, broadcast to the per-pair rows."""
    latest = latest_competitor_prices(silver_precos)
    newest = silver_precos.agg(F.max("data_da_coleta").alias("_newest")).withColumn("_k", F.lit(1))
    aged = latest.withColumn("_k", F.lit(1)).join(F.broadcast(newest), "_k").select(
        "id_produto",
        "nome_concorrente",
        F.col("data_da_coleta").alias("ultima_coleta"),
        F.col("preco_concorrente").alias("ultimo_preco"),
        F.datediff("_newest", "data_da_coleta").alias("dias_sem_coleta"),
    )
    return aged.where(F.col("dias_sem_coleta") > F.lit(max_age_days))


STALE_COMPETITOR_PRICES_QUERY = f"""WITH {MARTS_SQL},
latest AS (
  SELECT id_produto, nome_concorrente, max(data_da_coleta) AS ultima_coleta,
         arg_max(preco_concorrente, data_da_coleta) AS ultimo_preco
  FROM silver_preco_competidores GROUP BY id_produto, nome_concorrente)
SELECT id_produto, nome_concorrente, ultima_coleta, ultimo_preco,
       CAST(datediff('day', ultima_coleta, (SELECT max(data_da_coleta) FROM silver_preco_competidores)) AS INTEGER)
         AS dias_sem_coleta
FROM latest
WHERE datediff('day', ultima_coleta, (SELECT max(data_da_coleta) FROM silver_preco_competidores)) > 30"""


# ---------------------------------------------------------------- monthly price index


def price_index_by_category_month(fct_precos: DataFrame, dim_produtos: DataFrame) -> DataFrame:
    """Per calendar month of collection and product category: observations of priced
    products (list price above 0), products observed, and the basket index: our list
    prices summed over those observations against the competitor prices summed, times
    100 (above 100 means we are dearer on what competitors were seen selling).

    Observations are summed per product and month (exact decimals) before the product
    join; the only division is the final one."""
    d = F.col("data_da_coleta")
    per_product = fct_precos.groupBy("id_produto", F.year(d).alias("ano"), F.month(d).alias("mes")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("preco_concorrente").alias("_theirs")
    )
    priced = dim_produtos.where(F.col("preco_atual") > 0).select("id_produto", "categoria", "preco_atual")
    joined = per_product.join(priced, "id_produto", "inner")
    agg = joined.groupBy("ano", "mes", "categoria").agg(
        F.sum("_n").cast("bigint").alias("observacoes"),
        F.count(F.lit(1)).alias("produtos"),
        F.sum(F.col("preco_atual") * F.col("_n")).alias("_ours"),
        F.sum("_theirs").alias("_theirs"),
    )
    return agg.select(
        "ano", "mes", "categoria", "observacoes", "produtos",
        F.when(F.col("_theirs") != 0, (F.col("_ours") * F.lit(100)).cast("double") / F.col("_theirs").cast("double")).alias(
            "indice_preco"
        ),
    )


PRICE_INDEX_BY_CATEGORY_MONTH_QUERY = f"""WITH {MARTS_SQL}
SELECT CAST(year(f.data_da_coleta) AS INTEGER) AS ano, CAST(month(f.data_da_coleta) AS INTEGER) AS mes, p.categoria,
       CAST(count(*) AS BIGINT) AS observacoes, CAST(count(DISTINCT f.id_produto) AS BIGINT) AS produtos,
       CASE WHEN sum(f.preco_concorrente) <> 0
            THEN CAST(sum(p.preco_atual) * 100 AS DOUBLE) / CAST(sum(f.preco_concorrente) AS DOUBLE) END AS indice_preco
FROM fct_precos f JOIN dim_produtos p ON f.id_produto = p.id_produto
WHERE p.preco_atual > 0
GROUP BY 1, 2, 3"""
