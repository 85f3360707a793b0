"""Lazily built layers over one folder of raw source tables.

``Layers`` exposes each silver, star-schema and mart table of a source folder as a
DataFrame plan built on demand. A source is resolved and validated the first time a
table needs it, so a job reads only the sources it uses. Nothing is computed until an
action or a write; Catalyst sees one plan per job.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from retailstar.config import DEFAULT_PARAMS, SOURCE_COLUMNS, Params
from retailstar.plans import marts, silver, star
from retailstar.sources.raw import read_source


class LazySources(Mapping):
    """The raw sources of a folder, each read (and validated) on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._frames = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SOURCE_COLUMNS:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_source(self._spark, self._root, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_COLUMNS)

    def __len__(self) -> int:
        return len(SOURCE_COLUMNS)


class Layers:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        params: Params = DEFAULT_PARAMS,
        run_time: dt.datetime | None = None,
        raw: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.params = params
        self.run_time = run_time or dt.datetime.now(dt.timezone.utc)
        self.raw = raw if raw is not None else LazySources(spark, root)

    # silver
    @cached_property
    def silver_vendas(self) -> DataFrame:
        return silver.silver_sales(self.raw["vendas"], self.params, self.run_time)

    @cached_property
    def silver_clientes(self) -> DataFrame:
        return silver.silver_customers(self.raw["clientes"], self.run_time)

    @cached_property
    def silver_produtos(self) -> DataFrame:
        r = self.raw
        return silver.silver_products(r["produtos"], r["vendas"], r["preco_competidores"], self.params, self.run_time)

    @cached_property
    def silver_preco_competidores(self) -> DataFrame:
        return silver.silver_competitor_prices(self.raw["preco_competidores"], self.run_time)

    # star schema
    @cached_property
    def dim_clientes(self) -> DataFrame:
        return star.dim_customers(self.silver_clientes)

    @cached_property
    def dim_produtos(self) -> DataFrame:
        return star.dim_products(self.silver_produtos)

    @cached_property
    def dim_datas(self) -> DataFrame:
        return star.dim_dates(self.silver_vendas, self.silver_preco_competidores)

    @cached_property
    def dim_concorrentes(self) -> DataFrame:
        return star.dim_competitors(self.silver_preco_competidores)

    @cached_property
    def fct_vendas(self) -> DataFrame:
        return star.fact_sales(self.silver_vendas)

    @cached_property
    def fct_precos(self) -> DataFrame:
        return star.fact_competitor_prices(self.silver_preco_competidores)

    # marts
    @cached_property
    def vendas_temporais(self) -> DataFrame:
        return marts.sales_by_hour(self.fct_vendas)

    @cached_property
    def clientes_segmentacao(self) -> DataFrame:
        return marts.customer_segments(self.fct_vendas, self.dim_clientes, self.params)

    @cached_property
    def precos_competitividade(self) -> DataFrame:
        return marts.price_competitiveness(self.dim_produtos, self.fct_precos, self.fct_vendas)
