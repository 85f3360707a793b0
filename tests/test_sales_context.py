"""Market prices, customer versions and baskets against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from retailstar import jobs
from retailstar.layers import Layers
from retailstar.plans import silver
from tests.conftest import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def layers(request, spark, data_dir):
    return Layers(spark, os.path.join(data_dir, request.param))


def market_by_hand(sales, observations):
    """``observations`` by product and competitor; per sale the known prices are looked up one by one."""
    seen = defaultdict(lambda: defaultdict(list))
    for o in observations:
        seen[o.id_produto][o.nome_concorrente.lower()].append((o.data_coleta, o.preco_concorrente, o.nome_concorrente))
    for s in sales:
        known = [max(x for x in prices if x[0] <= s.data_venda)[1:] for prices in seen[s.id_produto].values() if min(prices)[0] <= s.data_venda]
        price, name = min(known, default=(None, None))
        gap = float((s.preco_unitario - price) * 100) / float(price) if known else None
        yield (s.id_venda, s.id_produto, s.data_venda, s.preco_unitario, len(known), price, name, gap)


def history_by_hand(customers):
    versions = defaultdict(dict)
    for r in customers:
        shown = (r.nome_cliente, r.estado, r.pais)
        kept = versions[r.id_cliente].get(r.data_cadastro)
        versions[r.id_cliente][r.data_cadastro] = max(shown, kept) if kept else shown
    for customer, by_time in versions.items():
        periods = []
        for time in sorted(by_time, key=lambda t: (t is not None, t)):
            if not periods or periods[-1][1] != by_time[time]:
                periods.append((time, by_time[time]))
        for i, (time, shown) in enumerate(periods):
            until = periods[i + 1][0] if i + 1 < len(periods) else None
            yield (customer, i + 1, *shown, time, until, until is None)


def test_customer_history(spark, layers):
    history = jobs.customer_history(spark, layers.root)
    typed = silver.typed_customers(layers.raw["clientes"]).collect()
    assert rows_of(history) == sorted(history_by_hand(typed), key=repr)
    current = ["id_cliente", "nome_cliente", "estado", "pais"]
    assert rows_of(history.where("atual"), current) == rows_of(layers.silver_clientes, current)


def together_by_hand(sales, n, least):
    baskets, buyers, common = defaultdict(set), defaultdict(set), defaultdict(int)
    for r in sales:
        baskets[r.id_cliente].add(r.id_produto)
        buyers[r.id_produto].add(r.id_cliente)
    for products in baskets.values():
        for pair in combinations(sorted(products), 2):
            common[pair] += 1
    related = defaultdict(list)
    for (a, b), count in common.items():
        if count >= least:
            lift = Fraction(count * len(baskets), len(buyers[a]) * len(buyers[b]))
            related[a].append((-lift, -count, b))
            related[b].append((-lift, -count, a))
    for product, partners in related.items():
        for i, (lift, count, partner) in enumerate(sorted(partners)[:n]):
            yield (product, i + 1, partner, -count, float(f"{float(-lift):.9g}"))
