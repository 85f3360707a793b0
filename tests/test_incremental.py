"""Batches merged one after the other give the tables of one full build, and leave files they don't touch."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailstar import incremental
from retailstar.config import DEFAULT_PARAMS, SOURCE_COLUMNS
from retailstar.layers import Layers
from retailstar.operators import merge
from retailstar.plans import silver, upserts
from retailstar.plans.silver import AUDIT
from retailstar.plans.upserts import PartSizes
from retailstar.refresh import GOLD_TABLES, MART_TABLES, SILVER_TABLES, full_refresh
from retailstar.sources.parts import PART
from retailstar.sources.raw import read_source
from tests.conftest import rows_of

TABLES = SILVER_TABLES + GOLD_TABLES + MART_TABLES
# Small parts, so that a small batch leaves most of them alone.
SIZES = PartSizes(sale_ids=300, price_days=60, others=5)


def prefix():
    return f"t{uuid.uuid4().hex[:8]}_"


def published_rows(spark, before):
    found = {}
    for _, namespace, name, _ in TABLES:
        table = spark.table(f"{before}{namespace}.{name}")
        found[name] = rows_of(table.drop(AUDIT))
    return found


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers(spark, os.path.join(data_dir, "odd"))


@pytest.fixture(scope="module")
def expected(layers):
    return {name: rows_of(getattr(layers, attribute).drop(AUDIT)) for _, _, name, attribute in TABLES}


def dealt(layers, batches):
    """Made up: every source's rows dealt at random into ``batches``."""
    place = F.floor(F.rand(len(batches)) * len(batches)).cast("int")
    numbered = {name: layers.raw[name].select(*columns).withColumn("_b", place) for name, columns in SOURCE_COLUMNS.items()}
    return {b: {name: rows.where(F.col("_b") == i).drop("_b") for name, rows in numbered.items()} for i, b in enumerate(batches)}


def test_batches_in_any_order_equal_one_build(spark, layers, expected):
    before = prefix()
    batches = dealt(layers, ["c", "a", "b"])
    for name in ("b", "c", "c", "a", "b"):  # two of them delivered twice
        totals = incremental.incremental_refresh(spark, name, batches[name], prefix=before, sizes=SIZES)
    assert published_rows(spark, before) == expected
    for name, columns in SOURCE_COLUMNS.items():
        assert rows_of(spark.table(f"{before}raw.{name}")) == rows_of(layers.raw[name].select(*columns))
    rows = {r.table_name: r.rows for r in totals.collect()}
    assert rows["bronze_vendas"] == layers.raw["vendas"].count()
    assert {name: rows[name] for name in expected} == {name: len(found) for name, found in expected.items()}


def test_stopped_batch_is_finished_by_its_next_delivery(spark, layers, expected, monkeypatch):
    before = prefix()
    batches = dealt(layers, ["1", "2"])
    incremental.incremental_refresh(spark, "1", batches["1"], prefix=before, sizes=SIZES)
    for step in ("publish_table", "publish_version"):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(incremental, step, stopped)
            incremental.incremental_refresh(spark, "2", batches["2"], prefix=before, sizes=SIZES)
    incremental.incremental_refresh(spark, "2", batches["2"], prefix=before, sizes=SIZES)
    assert published_rows(spark, before) == expected


def stopped(*_):
    raise OSError("stopped by the test")


def test_small_batch_leaves_other_files_alone(spark, data_dir):
    layers, before = Layers(spark, os.path.join(data_dir, "sf0.001")), prefix()
    sales = layers.raw["vendas"].select(*SOURCE_COLUMNS["vendas"])
    incremental.upsert_fact_sales(spark, sales, prefix=before, sizes=SIZES)

    def files(table):
        return set(spark.table(f"{before}{table}").inputFiles())

    tables = ("silver.silver_vendas", "gold.gold_fct_vendas")
    old = {t: files(t) for t in tables}
    edited = layers.silver_vendas.orderBy("data_venda").limit(1)  # the only sale of its hour moves to another
    alone = edited.select("id_venda", (F.col("data_venda") + F.expr("INTERVAL 400 DAYS")).alias("data_venda"), "id_cliente", "id_produto", "canal_venda", "quantidade", "preco_unitario")
    rows = sales.unionByName(alone.withColumns({c: F.col(c).cast("bigint") for c in ("id_venda", "id_cliente", "id_produto")}))
    incremental.upsert_fact_sales(spark, rows.join(alone.select("id_venda"), "id_venda", "left_semi"), prefix=before, sizes=SIZES)
    for t in tables:
        assert len(old[t] & files(t)) >= len(old[t]) - 2 > 3
    whole = Layers(spark, "", raw={"vendas": rows})
    assert rows_of(spark.table(f"{before}gold_sales.gold_sales_vendas_temporais")) == rows_of(whole.vendas_temporais)
    assert rows_of(spark.table(f"{before}gold.gold_fct_vendas")) == rows_of(whole.fct_vendas)


def test_batches_and_full_refreshes_take_turns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    full_refresh(spark, root)
    expected = published_rows(spark, "")
    no_rows = {name: Layers(spark, root).raw[name].select(*columns).where("false") for name, columns in SOURCE_COLUMNS.items()}
    again = no_rows | {"vendas": Layers(spark, root).raw["vendas"].select(*SOURCE_COLUMNS["vendas"]).limit(50)}
    for batch in (no_rows, again):
        incremental.incremental_refresh(spark, "more", batch, sizes=SIZES)
        assert published_rows(spark, "") == expected
    full_refresh(spark, root)
    assert published_rows(spark, "") == expected


def test_a_merge_shuffles_its_rows_once(spark, sf001):
    sales = silver.enrich_sales(silver.valid_sales(read_source(spark, sf001, "vendas")), DEFAULT_PARAMS, silver.audit_time(None))
    prices = silver.price_rows(silver.valid_prices(read_source(spark, sf001, "preco_competidores")))
    for rows, part, merge in ((sales, upserts.sale_part(), upserts.merge_sales), (prices, upserts.price_part(), upserts.merge_prices)):
        dealt = rows.withColumn(PART, part)
        plan = merge(dealt, dealt)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1


def test_tasks_of_a_merge_stay_small_with_any_number_of_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(merge, "TASK_ROWS", 100)
    # Made up: a part of 3000 rows in two versions each, one of 10 and one of 50 rows.
    rows = spark.range(3060).select("id", F.when(F.col("id") < 3000, "a").when(F.col("id") < 3010, "b").otherwise("c").alias(PART))
    old, new = rows.withColumn("v", F.lit(1)), rows.withColumn("v", F.lit(2))
    shuffled = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 2)
    try:
        merged = merge.merge_latest(old, new, ["id"], ["v"], PART).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffled)
    assert sorted((r.id, r.v) for r in merged) == [(i, 2) for i in range(3060)]
    tasks = Counter(r.task for r in merged)
    assert max(tasks.values()) < 150 and len(tasks) > 50
    assert len({r.task for r in merged if r[PART] != "a"}) <= 2


def test_hours_with_other_sales_are_found_without_a_shuffle_of_the_sales(spark):
    # Made up: one sale moves to another hour, one swaps two values, one of two in an hour vanishes, one stays.
    schema = "id_venda string, id_cliente string, id_produto string, data_venda date, hora_venda int"
    day = dt.date(2025, 1, 1)
    old = spark.createDataFrame([("1", "7", "8", day, 1), ("2", None, "8", day, 2), ("3", "7", "8", day, 3), ("4", "7", "8", day, 3), ("5", "7", "8", day, 4)], schema)
    new = spark.createDataFrame([("1", "7", "8", day, 5), ("2", "8", None, day, 2), ("3", "7", "8", day, 3), ("5", "7", "8", day, 4)], schema)
    hours = incremental.changed_hours(old, new)
    assert sorted(r.hora_venda for r in hours.collect()) == [1, 2, 3, 5]
    plan = hours._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "hashpartitioning(id_venda" not in plan
    assert incremental.changed_hours(old, old).isEmpty()
