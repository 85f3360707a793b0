"""Expected values derived by hand from the cleaning, deduplication, band, segment and
price-class rules, on the rows of ``tests/worked_example.py``."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest

from retailstar.config import Params
from retailstar.layers import Layers
from retailstar.plans import marts
from retailstar.plans.contracts import gold_data_tests, silver_data_tests
from tests.worked_example import raw_tables

D = Decimal


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(spark, "", raw=raw_tables(spark))


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customers(layers):
    rows = by_key(layers.silver_clientes, "id_cliente")
    assert set(rows) == {"1", "2", "3"}
    assert (rows["1"].nome_cliente, rows["1"].estado, rows["1"].pais) == ("Ana", "SP", "Brasil")
    assert (rows["2"].nome_cliente, rows["2"].estado, rows["2"].pais) == ("NAO_INFORMADO", "NAO_INFORMADO", "Guiné-Bissau")


def test_sales(layers):
    rows = by_key(layers.silver_vendas, "id_venda")
    assert set(rows) == {"1", "2", "3", "4"}
    assert (rows["1"].canal_venda, rows["1"].faixa_preco) == ("loja_fisica", "medio")
    assert (rows["2"].quantidade, rows["2"].data_venda, rows["2"].faixa_preco) == (50, dt.datetime(2024, 3, 1, 10, 45), "medio")
    assert (rows["3"].canal_venda, rows["3"].faixa_preco, rows["3"].quantidade) == ("NAO_INFORMADO", "caro", 5)
    assert (rows["4"].canal_venda, rows["4"].faixa_preco) == ("app", "barato")
    assert sum(r.receita_total for r in rows.values()) == D("15099.99")
    assert rows["3"].dia_semana == 0 and rows["3"].hora_venda == 23


def test_products(layers):
    rows = by_key(layers.silver_produtos, "id_produto")
    assert len(rows) == 9
    bands = {k: r.faixa_preco for k, r in rows.items()}
    assert bands["1"] == "MEDIO" and bands["3"] == "PREMIUM" and bands["4"] == "NAO_INFORMADO"
    assert bands["2"] == bands["5"] == bands["6"] == "BASICO"
    for inferred in ("7", "8", "9"):
        assert rows[inferred].status_cadastro == "INFERIDO"
        assert rows[inferred].nome_produto == f"Produto sem cadastro {inferred}"
        assert rows[inferred].preco_atual is None
    assert rows["2"].categoria == "NAO_INFORMADO"


def test_competitor_prices_and_keys(layers):
    rows = layers.silver_preco_competidores.collect()
    assert len(rows) == 9
    assert {r.nome_concorrente for r in rows} == {"Loja-A", "Loja B"}
    p1 = [r for r in rows if r.id_produto == "1" and r.nome_concorrente == "Loja-A" and r.data_da_coleta == dt.date(2024, 3, 1)]
    assert len(p1) == 1 and p1[0].preco_concorrente == D("900.00")
    assert p1[0].preco_competidor_key == md5("1|loja-a|2024-03-01")
    competitor = md5("loja-a")
    assert competitor == "1b2584841ae9d8b3c4c2d4d5dd89c117"
    keys = {r.concorrente_key for r in layers.dim_concorrentes.collect()}
    assert competitor in keys
    fact = [r for r in layers.fct_precos.collect() if r.concorrente_key == competitor and r.id_produto == "1"]
    assert md5(f"1|{competitor}|2024-03-01") in {r.preco_competidor_key for r in fact}


def test_dates(layers):
    rows = by_key(layers.dim_datas, "data")
    assert set(rows) == {dt.date(2024, 3, 1), dt.date(2024, 3, 3), dt.date(2024, 3, 5)}
    first = rows[dt.date(2024, 3, 1)]
    assert (first.dia_semana_nome, first.dia_semana, first.numero_semana, first.is_primeiro_dia_mes) == ("Sexta", 5, 9, True)
    sunday = rows[dt.date(2024, 3, 3)]
    assert (sunday.dia_semana_nome, sunday.dia_semana, sunday.is_fim_de_semana) == ("Domingo", 0, True)
    tuesday = rows[dt.date(2024, 3, 5)]
    assert (tuesday.dia_semana_nome, tuesday.numero_semana, tuesday.nome_mes) == ("Terca", 10, "March")


def test_sales_by_hour(layers):
    rows = {(r.data_venda, r.hora_venda): r for r in layers.vendas_temporais.collect()}
    late = rows[(dt.date(2024, 3, 3), 23)]
    assert (late.receita_total, late.quantidade_total, late.total_vendas, late.total_clientes_unicos) == (D("5099.99"), 6, 2, 2)
    assert late.ticket_medio == pytest.approx(2549.995)
    morning = rows[(dt.date(2024, 3, 1), 10)]
    assert (morning.receita_total, morning.quantidade_total, morning.total_vendas, morning.total_clientes_unicos) == (D("10000.00"), 60, 2, 1)
    assert morning.dia_da_semana == "Sexta"


def test_customer_segments(layers):
    rows = by_key(layers.clientes_segmentacao, "cliente_id")
    assert (rows["1"].receita_total, rows["1"].total_compras, rows["1"].segmento_cliente, rows["1"].ranking_receita) == (D("10000.00"), 2, "VIP", 1)
    assert (rows["2"].nome_cliente, rows["2"].segmento_cliente, rows["2"].ranking_receita) == ("NAO_INFORMADO", "TOP_TIER", 2)
    assert (rows["9"].nome_cliente, rows["9"].segmento_cliente, rows["9"].ranking_receita) == (None, "REGULAR", 3)
    assert "3" not in rows
    as_of = marts.customer_segments(layers.fct_vendas, layers.dim_clientes, Params(), cutoff=dt.date(2024, 3, 1)).collect()
    assert [r.cliente_id for r in as_of] == ["1"]


def test_price_competitiveness(layers):
    rows = by_key(layers.precos_competitividade, "produto_id")
    expected = {
        "3": ("1000.01", 800.0, 1, False, 25.00125, 25.00125, "MAIS_CARO_QUE_TODOS", "5000.00"),
        "1": ("1000.00", 950.0, 2, False, 5.26316, 11.11111, "ACIMA_DA_MEDIA", "5000.00"),
        "2": ("500.00", 500.0, 1, False, 0.0, 0.0, "NA_MEDIA", "5000.00"),
        "6": ("80.00", 90.0, 2, False, -11.11111, 14.28571, "ABAIXO_DA_MEDIA", "0.00"),
        "5": ("50.00", 100.0, 1, False, -50.0, -50.0, "MAIS_BARATO_QUE_TODOS", "0.00"),
        "4": (None, 40.0, 1, False, None, None, "SEM_DADOS", "0.00"),
        "7": (None, None, 0, True, None, None, "SEM_DADOS", "0.00"),
        "8": (None, None, 0, True, None, None, "SEM_DADOS", "99.99"),
        "9": (None, None, 0, True, None, None, "SEM_DADOS", "0.00"),
    }
    assert set(rows) == set(expected)
    for key, (own, mean, n, no_data, vs_mean, vs_min, cls, revenue) in expected.items():
        r = rows[key]
        assert r.nosso_preco == (D(own) if own else None), key
        assert r.preco_medio_concorrentes == (pytest.approx(mean) if mean is not None else None), key
        assert (r.total_concorrentes, r.sem_dados_concorrente, r.classificacao_preco) == (n, no_data, cls), key
        for got, want in ((r.diferenca_percentual_vs_media, vs_mean), (r.diferenca_percentual_vs_minimo, vs_min)):
            assert got == (pytest.approx(want, abs=1e-5) if want is not None else None), key
        assert r.receita_total == D(revenue), key


def test_contracts_three_failures(layers):
    silver = silver_data_tests(
        {
            "silver_clientes": layers.silver_clientes,
            "silver_produtos": layers.silver_produtos,
            "silver_vendas": layers.silver_vendas,
            "silver_preco_competidores": layers.silver_preco_competidores,
        }
    ).collect()
    gold = gold_data_tests(
        {
            "gold_dim_clientes": layers.dim_clientes,
            "gold_dim_produtos": layers.dim_produtos,
            "gold_dim_datas": layers.dim_datas,
            "gold_dim_concorrentes": layers.dim_concorrentes,
            "gold_fct_vendas": layers.fct_vendas,
            "gold_fct_precos_competidores": layers.fct_precos,
            "gold_sales_vendas_temporais": layers.vendas_temporais,
            "gold_customer_success_clientes_segmentacao": layers.clientes_segmentacao,
            "gold_pricing_precos_competitividade": layers.precos_competitividade,
        }
    ).collect()
    assert len(silver) == 33 and len(gold) == 31
    failing = {(r.table_name, r.column_name, r.check_name): r.failures for r in silver + gold if r.failures}
    assert failing == {
        ("silver_vendas", "id_cliente", "relationships"): 1,
        ("silver_vendas", "canal_venda", "accepted_values"): 1,
        ("gold_fct_vendas", "id_cliente", "relationships"): 1,
    }


def test_display_orders(layers):
    hours = [(r.data_venda, r.hora_venda) for r in marts.sales_by_hour_display(layers.vendas_temporais).collect()]
    assert hours == [(dt.date(2024, 3, 3), 23), (dt.date(2024, 3, 1), 10)]
    ranks = [r.ranking_receita for r in marts.customer_segments_display(layers.clientes_segmentacao).collect()]
    assert ranks == [1, 2, 3]
    gaps = [r.produto_id for r in marts.price_competitiveness_display(layers.precos_competitividade).collect()]
    assert gaps[:5] == ["3", "1", "2", "6", "5"] and set(gaps[5:]) == {"4", "7", "8", "9"}
