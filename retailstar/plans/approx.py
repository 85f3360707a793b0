"""Approximate sales rollups for fast dashboards.

Each keeps the exact keys and counts of its exact counterpart and approximates only
the expensive measure, with a stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators import top_n

# Base-2 logarithm of the sketch size: relative error about 1.6%, next to none for few values.
DISTINCT_LOG_SIZE = 12
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_customers_by_hour(fct_vendas: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Exact sales and a sketch estimate of distinct customers per date and hour.

    The HyperLogLog sketch lists single values while they are few, so small hours are
    counted almost exactly and take little room in the shuffle; it merges map-side like any
    aggregate. The estimate is clamped to the possible range: at least 1 and at most the
    number of sales."""
    agg = fct_vendas.groupBy("data_venda", "hora_venda").agg(
        F.count("id_venda").alias("total_vendas"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id_cliente", log_size)).alias("_est"),
    )
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("total_vendas"))
    return agg.select("data_venda", "hora_venda", "total_vendas", est.cast("bigint").alias("clientes_aprox"))


def approx_sale_value_quantiles(fct_vendas: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact sales and approximate median, 90th and 99th percentile of sale revenue per
    channel. Each returned value is an observed revenue whose rank is within
    n / ``accuracy`` of the exact one."""
    agg = fct_vendas.groupBy("canal_venda").agg(
        F.count("id_venda").alias("total_vendas"),
        F.percentile_approx("receita_total", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "canal_venda",
        "total_vendas",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(fct_vendas: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best-selling products by units.

    Units per product are summed exactly: the aggregate is combined map-side, so it
    costs one shuffle of at most one row per product and input task, and the top ``k``
    is taken per partition before the final merge. The estimate is therefore exact,
    which satisfies any error bound a sketch would."""
    units = fct_vendas.groupBy("id_produto").agg(F.sum("quantidade").cast("bigint").alias("unidades_aprox"))
    head = top_n(units, [F.desc("unidades_aprox"), F.asc("id_produto")], k, "posicao")
    return head.select("posicao", "id_produto", "unidades_aprox")
