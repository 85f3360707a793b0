"""Business parameters and shared labels."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Label used wherever a text attribute is missing ("not provided").
NOT_PROVIDED = "NAO_INFORMADO"

# Source tables and their documented columns, in contract order.
SOURCE_COLUMNS: dict[str, tuple[str, ...]] = {
    "vendas": (
        "id_venda",
        "data_venda",
        "id_cliente",
        "id_produto",
        "canal_venda",
        "quantidade",
        "preco_unitario",
    ),
    "clientes": ("id_cliente", "nome_cliente", "estado", "pais", "data_cadastro"),
    "produtos": (
        "id_produto",
        "nome_produto",
        "categoria",
        "marca",
        "preco_atual",
        "data_criacao",
    ),
    "preco_competidores": (
        "id_produto",
        "nome_concorrente",
        "preco_concorrente",
        "data_coleta",
    ),
}


# Documented raw schemas, used where files are read without inference (streams).
SOURCE_SCHEMAS: dict[str, str] = {
    "vendas": (
        "id_venda BIGINT, data_venda TIMESTAMP_NTZ, id_cliente BIGINT, id_produto BIGINT, "
        "canal_venda STRING, quantidade INT, preco_unitario DECIMAL(10,2)"
    ),
    "clientes": "id_cliente BIGINT, nome_cliente STRING, estado STRING, pais STRING, data_cadastro TIMESTAMP_NTZ",
    "produtos": (
        "id_produto BIGINT, nome_produto STRING, categoria STRING, marca STRING, "
        "preco_atual DECIMAL(10,2), data_criacao TIMESTAMP_NTZ"
    ),
    "preco_competidores": (
        "id_produto BIGINT, nome_concorrente STRING, preco_concorrente DECIMAL(10,2), data_coleta TIMESTAMP_NTZ"
    ),
}


@dataclass(frozen=True)
class Params:
    """Thresholds of the bands and segments, with their business defaults.

    ``segment_cutoff`` restricts the customer mart to sales on or before that date.
    """

    vip_threshold: int = 10000
    top_tier_threshold: int = 5000
    sale_cheap_max: int = 100
    sale_mid_max: int = 500
    product_premium_min: int = 1000
    product_mid_min: int = 500
    segment_cutoff: dt.date | None = None


DEFAULT_PARAMS = Params()
