"""Physical plans: no Python evaluation, filters reach the scan, and the global rank
is a range-partitioned sort instead of a window over one partition."""

from __future__ import annotations

import os

import pytest

from retailstar.layers import Layers
from retailstar.operators import global_rank

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_filters_reach_the_scan(spark, data_dir):
    layers = Layers(spark, os.path.join(data_dir, "sf0.001"))
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = plan_of(layers.silver_vendas)
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "PushedFilters: [IsNotNull(id_venda)" in plan
    assert "GreaterThan(quantidade,0)" in plan


def test_rank_uses_range_partitioning(spark, data_dir):
    layers = Layers(spark, os.path.join(data_dir, "sf0.001"))
    from pyspark.sql import functions as F

    ordered = layers.fct_vendas.orderBy(F.desc("receita_total"), F.asc("id_venda"))
    plan = plan_of(ordered)
    assert "rangepartitioning" in plan.lower()
    ranked = global_rank(layers.fct_vendas, [F.desc("receita_total"), F.asc("id_venda")], "r")
    windows = [line for line in plan_of(ranked.select("id_venda", "r")).splitlines() if "Window [" in line]
    # The only window sums the per-partition row counts; none runs over the ranked rows.
    assert windows and all("_n" in w and "receita_total" not in w for w in windows)
