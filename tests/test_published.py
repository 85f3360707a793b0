"""Jobs over the published tables of one refresh, and the demand forecast."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailstar import jobs, published
from retailstar.config import Params
from retailstar.layers import Layers
from retailstar.plans.forecast import customer_return_forecast, product_demand_forecast
from retailstar.refresh import full_refresh
from tests.conftest import rows_of

SETTINGS = Params(20000, 8000, 50, 300, 2000, 800, dt.date(2025, 6, 30))


@pytest.fixture(scope="module")
def refreshed(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    full_refresh(spark, root, SETTINGS)
    return Layers(spark, root, SETTINGS)


def test_dashboard_reads_published_tables_alone(spark, refreshed):
    for (page, report), (rows, _) in published.dashboard_reports(spark).items():
        read = rows.inputFiles()
        assert read and all("/gold" in f or "/ranked/" in f for f in read), (page, report)
    first = rows_of(published.publish_dashboard(spark))
    assert rows_of(published.publish_dashboard(spark)) == first
    assert rows_of(spark.table("dashboard.pages")) == first
    assert len({r[:4] for r in first}) == len(first)
    daily = {(r[2], r[3]): r[4] for r in first if r[1] == "daily_sales_kpis"}
    for r in jobs.daily_sales_kpis(spark, refreshed.root).collect():
        assert daily[(str(r.data_venda), "receita_total")] == pytest.approx(float(r.receita_total))
        assert daily[(str(r.data_venda), "total_clientes")] == r.total_clientes


def test_dictionary_lists_columns_and_stored_tags(spark, refreshed):
    rows = published.data_dictionary(spark).collect()
    tables = {r.table_name: r for r in rows}
    assert len(tables) == 17
    assert Counter((r.kind, *r.tags) for r in tables.values()) == {
        ("view", "bronze", "raw"): 4,
        ("table", "cleaned", "silver"): 4,
        ("table", "dimensional", "gold"): 6,
        ("table", "gold", "kpi", "mart", "metrics"): 3,
    }
    dates = [(r.column_position, r.column_name, r.data_type) for r in rows if r.table_name == "gold_dim_datas"]
    assert dates[:2] == [(1, "data", "date"), (2, "ano", "int")]


def test_labels_follow_the_settings_of_the_run(spark, refreshed):
    counts = {(r.table_name, r.label): r.rows for r in published.label_counts(spark).collect()}
    prices = [r[0] for r in refreshed.silver_vendas.select("preco_unitario").collect()]
    assert counts[("silver_vendas", "barato")] == sum(p < 50 for p in prices)
    assert counts[("silver_vendas", "caro")] == sum(p > 300 for p in prices)
    revenue = Counter()
    for r in refreshed.fct_vendas.where("data_venda <= '2025-06-30'").collect():
        revenue[r.id_cliente] += r.receita_total
    mart = "gold_customer_success_clientes_segmentacao"
    assert counts.get((mart, "VIP"), 0) == sum(v >= 20000 for v in revenue.values())
    assert sum(n for (table, _), n in counts.items() if table == mart) == len(revenue)


def test_checks_of_published_tables(spark, refreshed):
    assert published.check_published_tables(spark).count() == 64


def test_forecast_beats_repeating_the_last_weeks(spark, sf001):
    sales = Layers(spark, sf001).fct_vendas
    found = product_demand_forecast(sales)
    rows = found.collect()
    start = dt.date(2025, 12, 4)
    real, before = Counter(), Counter()
    for r in sales.where("data_venda between '2025-11-06' and '2025-12-31'").collect():
        (real if r.data_venda >= start else before)[r.id_produto] += r.quantidade
    assert {r.id_produto for r in rows} == {r[0] for r in sales.where(F.col("data_venda") < start).select("id_produto").distinct().collect()}
    assert all(r.quantidade_real == real[r.id_produto] and r.quantidade_anterior == before[r.id_produto] and r.previsao >= 0 for r in rows)
    assert sum(abs(r.previsao - r.quantidade_real) for r in rows) <= 0.9 * sum(abs(r.quantidade_anterior - r.quantidade_real) for r in rows)
    # Later sales change no forecast.
    assert rows_of(product_demand_forecast(sales.where(F.col("data_venda") < start)), ["id_produto", "previsao"]) == rows_of(found, ["id_produto", "previsao"])
    assert product_demand_forecast(sales.where("false")).count() == 0


def test_return_forecast_beats_the_true_share(spark, sf001):
    sales = Layers(spark, sf001).fct_vendas
    found = customer_return_forecast(sales)
    rows = found.collect()
    start, end = dt.date(2025, 10, 3), dt.date(2025, 12, 31)
    before, back = Counter(), set()
    for r in sales.select("id_cliente", "data_venda").collect():
        if r.data_venda < start:
            before[r.id_cliente] += 1
        elif r.data_venda <= end:
            back.add(r.id_cliente)
    assert {r.id_cliente: (r.compras_anteriores, r.voltou) for r in rows} == {c: (n, c in back) for c, n in before.items()}
    share = sum(r.voltou for r in rows) / len(rows)
    assert sum((r.probabilidade - r.voltou) ** 2 for r in rows) / len(rows) <= 0.985 * share * (1 - share)
    # Later sales change no forecast.
    columns = ["id_cliente", "probabilidade", "ultima_compra"]
    assert rows_of(customer_return_forecast(sales.where(F.col("data_venda") < start)), columns) == rows_of(found, columns)
    assert customer_return_forecast(sales.where("false")).count() == 0
