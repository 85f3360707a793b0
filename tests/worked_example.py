"""A hand-made set of raw rows covering every threshold boundary, cleaning rule and
price class. All names and values are made up for the test."""

from __future__ import annotations

import datetime as dt

T = dt.datetime


def raw_tables(spark):
    clientes = spark.createDataFrame(
        [
            (1, "Ana Antiga", "rj", "brasil", T(2023, 1, 1)),
            (1, " Ana ", " sp", "BRASIL", T(2024, 1, 1)),
            (1, "Ana Sem Data", "mg", "brasil", None),
            (2, "", None, "guiné-bissau", None),
            (3, "Caio", "ba", "brasil", T(2024, 1, 1)),
            (None, "Sem Id", "ba", "brasil", T(2024, 1, 1)),
        ],
        "id_cliente BIGINT, nome_cliente STRING, estado STRING, pais STRING, data_cadastro TIMESTAMP_NTZ",
    )
    produtos = spark.createDataFrame(
        [
            (1, "Fone", "audio", "acme", "10.00", T(2022, 1, 1)),
            (1, "Fone", "audio", "acme", "1000.00", T(2023, 1, 1)),
            (2, "Cabo", "", "acme", "500.00", T(2023, 1, 1)),
            (3, "TV", "video", None, "1000.01", T(2023, 1, 1)),
            (4, "Mouse", "info", "acme", None, T(2023, 1, 1)),
            (5, "Capa", "info", "acme", "50.00", T(2023, 1, 1)),
            (6, "Hub", "info", "acme", "80.00", None),
        ],
        "id_produto BIGINT, nome_produto STRING, categoria STRING, marca STRING, preco_atual STRING, data_criacao TIMESTAMP_NTZ",
    ).selectExpr("id_produto", "nome_produto", "categoria", "marca", "CAST(preco_atual AS DECIMAL(10,2)) AS preco_atual", "data_criacao")
    # Prices arrive as doubles here, to exercise rounding of half cents to two decimals.
    vendas = spark.createDataFrame(
        [
            (1, T(2024, 3, 1, 10, 15), 1, 1, " Loja Fisica ", 10, 500.00),
            (2, T(2024, 3, 1, 10, 45), 1, 2, "ECOMMERCE", 50, 100.00),
            (2, T(2024, 3, 2, 9, 0), 1, 2, "ecommerce", 0, 100.00),
            (3, T(2024, 3, 2, 8, 0), 2, 3, "ecommerce", 1, 900.00),
            (3, T(2024, 3, 3, 23, 59), 2, 3, None, 5, 1000.00),
            (4, T(2024, 3, 3, 23, 0), 9, 8, "app", 1, 99.99),
            (5, T(2024, 3, 4, 12, 0), 1, 9, "ecommerce", 1, 0.004),
        ],
        "id_venda BIGINT, data_venda TIMESTAMP_NTZ, id_cliente BIGINT, id_produto BIGINT, canal_venda STRING, "
        "quantidade INT, preco_unitario DOUBLE",
    )
    precos = spark.createDataFrame(
        [
            (1, "loja-a", "700.00", T(2024, 3, 1, 8)),
            (1, " LOJA-A ", "900.00", T(2024, 3, 1, 20)),
            (1, "loja-a", "900.00", T(2024, 3, 5, 8)),
            (1, "loja b", "1050.00", T(2024, 3, 1, 9)),
            (2, "loja b", "500.00", T(2024, 3, 1, 9)),
            (2, "loja b", "0.00", T(2024, 3, 1, 21)),
            (3, "loja b", "800.00", T(2024, 3, 1, 9)),
            (4, "loja b", "40.00", T(2024, 3, 1, 9)),
            (5, "loja b", "100.00", T(2024, 3, 1, 9)),
            (6, "loja b", "70.00", T(2024, 3, 1, 9)),
            (6, "loja-a", "110.00", T(2024, 3, 1, 9)),
            (7, "", "10.00", T(2024, 3, 1, 9)),
        ],
        "id_produto BIGINT, nome_concorrente STRING, preco_concorrente STRING, data_coleta TIMESTAMP_NTZ",
    ).selectExpr("id_produto", "nome_concorrente", "CAST(preco_concorrente AS DECIMAL(10,2)) AS preco_concorrente", "data_coleta")
    return {"vendas": vendas, "clientes": clientes, "produtos": produtos, "preco_competidores": precos}
