"""The declared data contracts of the silver and gold tables.

33 checks guard the silver layer and 31 the star schema and marts. They run on
published tables and report failures per check without blocking publication.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from retailstar.operators.quality import Check, run_checks
from retailstar.plans.audits import ACCEPTED_CHANNELS
from retailstar.plans.marts import PRICE_CLASSES

# Accepted values of the banded and flagged columns.
PRODUCT_BANDS = ("PREMIUM", "MEDIO", "BASICO", "NAO_INFORMADO")
PRODUCT_STATUSES = ("CADASTRADO", "INFERIDO")


def _key(table: str, column: str) -> list[Check]:
    return [Check(table, column, "unique"), Check(table, column, "not_null")]


def _nn(table: str, *columns: str) -> list[Check]:
    return [Check(table, c, "not_null") for c in columns]


def _rel(table: str, column: str, parent: str, field: str) -> list[Check]:
    return [Check(table, column, "not_null"), Check(table, column, "relationships", parent=(parent, field))]


def _acc(table: str, column: str, values: tuple[str, ...], not_null: bool = True) -> list[Check]:
    checks = [Check(table, column, "not_null")] if not_null else []
    return checks + [Check(table, column, "accepted_values", values=tuple(values))]


SILVER_CHECKS: tuple[Check, ...] = tuple(
    _key("silver_clientes", "id_cliente")
    + _nn("silver_clientes", "nome_cliente", "estado", "pais")
    + _key("silver_produtos", "id_produto")
    + _nn("silver_produtos", "nome_produto", "categoria", "marca")
    + _acc("silver_produtos", "faixa_preco", PRODUCT_BANDS)
    + _acc("silver_produtos", "status_cadastro", PRODUCT_STATUSES)
    + _key("silver_vendas", "id_venda")
    + _rel("silver_vendas", "id_cliente", "silver_clientes", "id_cliente")
    + _rel("silver_vendas", "id_produto", "silver_produtos", "id_produto")
    + _nn("silver_vendas", "data_da_venda", "quantidade", "preco_unitario", "receita_total")
    + _acc("silver_vendas", "canal_venda", ACCEPTED_CHANNELS)
    + _key("silver_preco_competidores", "preco_competidor_key")
    + _rel("silver_preco_competidores", "id_produto", "silver_produtos", "id_produto")
    + _nn("silver_preco_competidores", "nome_concorrente", "preco_concorrente", "data_da_coleta")
)

GOLD_CHECKS: tuple[Check, ...] = tuple(
    _key("gold_dim_clientes", "id_cliente")
    + _key("gold_dim_produtos", "id_produto")
    + _key("gold_dim_datas", "data")
    + _key("gold_dim_concorrentes", "concorrente_key")
    + _nn("gold_dim_concorrentes", "nome_concorrente")
    + _key("gold_fct_vendas", "id_venda")
    + _rel("gold_fct_vendas", "id_cliente", "gold_dim_clientes", "id_cliente")
    + _rel("gold_fct_vendas", "id_produto", "gold_dim_produtos", "id_produto")
    + _rel("gold_fct_vendas", "data_venda", "gold_dim_datas", "data")
    + _key("gold_fct_precos_competidores", "preco_competidor_key")
    + _rel("gold_fct_precos_competidores", "id_produto", "gold_dim_produtos", "id_produto")
    + _rel("gold_fct_precos_competidores", "concorrente_key", "gold_dim_concorrentes", "concorrente_key")
    + _rel("gold_fct_precos_competidores", "data_da_coleta", "gold_dim_datas", "data")
    + _nn("gold_sales_vendas_temporais", "data_venda")
    + _key("gold_customer_success_clientes_segmentacao", "cliente_id")
    + _key("gold_pricing_precos_competitividade", "produto_id")
    + _acc("gold_pricing_precos_competitividade", "classificacao_preco", PRICE_CLASSES, not_null=False)
)


def silver_data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of the 33 silver checks; ``tables`` maps silver table names to data."""
    return run_checks(tables, SILVER_CHECKS)


def gold_data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Failures of the 31 gold checks; ``tables`` maps gold table names to data."""
    return run_checks(tables, GOLD_CHECKS)


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _check_sql(c: Check) -> str:
    head = f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
    if c.kind == "not_null":
        body = f"count(*) FILTER (WHERE {c.column} IS NULL) FROM {c.table}"
    elif c.kind == "unique":
        body = f"count(*) FROM (SELECT {c.column} FROM {c.table} WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1) u"
    elif c.kind == "accepted_values":
        values = ", ".join(f"'{v}'" for v in c.values)
        body = f"count(DISTINCT {c.column}) FROM {c.table} WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({values})"
    else:
        parent, field = c.parent
        body = (
            f"count(*) FROM {c.table} WHERE {c.column} IS NOT NULL "
            f"AND {c.column} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL)"
        )
    return head + f"CAST({body.split(' FROM ', 1)[0]} AS BIGINT) AS failures FROM {body.split(' FROM ', 1)[1]}"


def _suite_sql(checks: tuple[Check, ...]) -> str:
    return "\nUNION ALL ".join(_check_sql(c) for c in checks)


def _gold_aliases() -> str:
    names = {
        "gold_dim_clientes": "dim_clientes",
        "gold_dim_produtos": "dim_produtos",
        "gold_dim_datas": "dim_datas",
        "gold_dim_concorrentes": "dim_concorrentes",
        "gold_fct_vendas": "fct_vendas",
        "gold_fct_precos_competidores": "fct_precos",
        "gold_sales_vendas_temporais": "vendas_temporais",
        "gold_customer_success_clientes_segmentacao": "clientes_segmentacao",
        "gold_pricing_precos_competitividade": "precos_competitividade",
    }
    return ",\n".join(f"{published} AS (SELECT * FROM {step})" for published, step in names.items())


def _marts_sql() -> str:
    from retailstar.plans.marts import MARTS_SQL

    return MARTS_SQL


SILVER_DATA_TESTS_QUERY = f"WITH {_marts_sql()}\n{_suite_sql(SILVER_CHECKS)}"
GOLD_DATA_TESTS_QUERY = f"WITH {_marts_sql()},\n{_gold_aliases()}\n{_suite_sql(GOLD_CHECKS)}"

EXTRACT_LOAD_SOURCES_QUERY = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows_read, CAST(count(*) AS BIGINT) AS rows_stored FROM {t}"
    for t in ("vendas", "clientes", "produtos", "preco_competidores")
)

_REFRESH_ROWS = (
    ("bronze_vendas", "bronze", "vendas"),
    ("bronze_clientes", "bronze", "clientes"),
    ("bronze_produtos", "bronze", "produtos"),
    ("bronze_preco_competidores", "bronze", "preco_competidores"),
    ("silver_clientes", "silver", "silver_clientes"),
    ("silver_vendas", "silver", "silver_vendas"),
    ("silver_produtos", "silver", "silver_produtos"),
    ("silver_preco_competidores", "silver", "silver_preco_competidores"),
    ("gold_dim_clientes", "gold", "dim_clientes"),
    ("gold_dim_produtos", "gold", "dim_produtos"),
    ("gold_dim_datas", "gold", "dim_datas"),
    ("gold_dim_concorrentes", "gold", "dim_concorrentes"),
    ("gold_fct_vendas", "gold", "fct_vendas"),
    ("gold_fct_precos_competidores", "gold", "fct_precos"),
    ("gold_sales_vendas_temporais", "mart", "vendas_temporais"),
    ("gold_customer_success_clientes_segmentacao", "mart", "clientes_segmentacao"),
    ("gold_pricing_precos_competitividade", "mart", "precos_competitividade"),
)

FULL_REFRESH_QUERY = f"WITH {_marts_sql()}\n" + "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{layer}' AS layer, CAST(count(*) AS BIGINT) AS rows FROM {step}"
    for name, layer, step in _REFRESH_ROWS
)
