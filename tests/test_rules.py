"""Properties of the jobs on the real tables: quarantine plus valid rows cover the
raw table, approximate rollups stay within their stated bounds, marts reconcile."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.layers import Layers
from retailstar.plans import approx, audits, silver


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_rejected_plus_valid_sales_cover_raw(spark, root):
    layers = Layers(spark, root)
    raw = layers.raw["vendas"]
    rejected = audits.rejected_sales(raw).count()
    valid = silver.valid_sales(raw).count()
    assert rejected + valid == raw.count()


def test_rejected_plus_valid_prices_cover_raw(spark, root):
    layers = Layers(spark, root)
    raw = layers.raw["preco_competidores"]
    assert audits.rejected_competitor_prices(raw).count() + silver.valid_prices(raw).count() == raw.count()


def test_revenue_reconciles(spark, root):
    assert all(r.matches for r in jobs.revenue_reconciliation(spark, root).collect())


def test_approx_distinct_customers_within_bounds(spark, root):
    layers = Layers(spark, root)
    est = approx.approx_distinct_customers_by_hour(layers.fct_vendas)
    exact = layers.vendas_temporais.select("data_venda", "hora_venda", "total_clientes_unicos")
    rows = est.join(exact, ["data_venda", "hora_venda"], "full").collect()
    assert all(r.clientes_aprox is not None and r.total_clientes_unicos is not None for r in rows)
    errors = [abs(r.clientes_aprox - r.total_clientes_unicos) / r.total_clientes_unicos for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert all(1 <= r.clientes_aprox <= r.total_vendas for r in rows)


def test_approx_quantiles_within_rank_tolerance(spark, root):
    layers = Layers(spark, root)
    got = {r.canal_venda: r for r in approx.approx_sale_value_quantiles(layers.fct_vendas).collect()}
    values = {}
    for r in layers.fct_vendas.select("canal_venda", "receita_total").collect():
        values.setdefault(r.canal_venda, []).append(r.receita_total)
    for channel, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[channel].total_vendas == n
        for q, v in ((0.5, got[channel].p50), (0.9, got[channel].p90), (0.99, got[channel].p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(lo <= r <= hi for r in ranks), (channel, q)


def test_approx_top_products(spark, root):
    layers = Layers(spark, root)
    exact = {r.id_produto: r.u for r in layers.fct_vendas.groupBy("id_produto").agg(F.sum("quantidade").alias("u")).collect()}
    total = sum(exact.values())
    got = approx.approx_top_products(layers.fct_vendas).collect()
    assert [r.posicao for r in sorted(got, key=lambda r: r.posicao)] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.unidades_aprox - exact[r.id_produto]) <= 0.001 * total
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    listed = {r.id_produto for r in got}
    assert all(p in listed for p, u in exact.items() if u > twentieth + 0.002 * total)
