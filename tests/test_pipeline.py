"""Loads, refreshes, exports and ad hoc queries: errors name the table, reruns replace
instead of appending, and a stopped refresh converges on a rerun."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql.utils import AnalysisException

from retailstar import jobs
from retailstar.config import SOURCE_COLUMNS
from retailstar.plans.adhoc import query_marts
from retailstar.published import answer_from_marts
from retailstar.refresh import RefreshError, extract_load, full_refresh
from retailstar.sources.object_store import ObjectStore, extract_from_object_store
from retailstar.sources.raw import SourceError
from tests.conftest import rows_of


@pytest.fixture()
def copy_of(scratch, data_dir):
    """A fresh copy of one scale's four source files (made by this test)."""

    def make(scale="sf0.001", skip=(), mutate=None):
        target = os.path.join(scratch, f"src-{uuid.uuid4().hex[:8]}")
        os.makedirs(target)
        for name in SOURCE_COLUMNS:
            if name not in skip:
                shutil.copy(os.path.join(data_dir, scale, f"{name}.parquet"), os.path.join(target, f"{name}.parquet"))
        return target

    return make


def test_extract_load_counts_and_replaces(spark, copy_of):
    root = copy_of()
    first = {r.table_name: (r.rows_read, r.rows_stored) for r in extract_load(spark, root).collect()}
    second = {r.table_name: (r.rows_read, r.rows_stored) for r in extract_load(spark, root).collect()}
    assert first == second
    assert all(a == b for a, b in first.values())
    assert spark.table("raw.vendas").count() == first["vendas"][0]


def test_missing_source_names_table_and_writes_nothing(spark, copy_of):
    root = copy_of(skip=("produtos",))
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    before = spark.table("raw.vendas").inputFiles() if spark.catalog.tableExists("raw.vendas") else None
    with pytest.raises(SourceError, match="produtos"):
        extract_load(spark, root)
    after = spark.table("raw.vendas").inputFiles() if spark.catalog.tableExists("raw.vendas") else None
    assert before == after


def test_missing_column_names_table(spark, scratch, copy_of):
    root = copy_of()
    bad = os.path.join(scratch, f"bad-{uuid.uuid4().hex[:8]}")
    spark.read.parquet(os.path.join(root, "clientes.parquet")).drop("pais").write.parquet(
        os.path.join(bad, "clientes.parquet")
    )
    for name in ("vendas", "produtos", "preco_competidores"):
        shutil.copy(os.path.join(root, f"{name}.parquet"), os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(SourceError, match="clientes.*pais"):
        extract_load(spark, bad)


def test_object_store_keys_never_in_errors(spark, scratch):
    # Made-up credentials for the test.
    store = ObjectStore("http://localhost:1", "sa-east-1", "AKIATESTKEY", "not-a-real-secret")
    with pytest.raises(SourceError) as err:
        extract_from_object_store(spark, os.path.join(scratch, "no-such-bucket"), store)
    assert "vendas" in str(err.value)
    assert "AKIATESTKEY" not in str(err.value) and "not-a-real-secret" not in str(err.value)
    assert "not-a-real-secret" not in repr(store)


def test_refresh_is_repeatable_and_survives_a_stop(spark, copy_of):
    root = copy_of()
    clean = sorted(tuple(r) for r in full_refresh(spark, root).collect())
    assert len(clean) == 17

    def stop(table):
        if table == "gold_dim_datas":
            raise RuntimeError("stopped")

    before = spark.table("gold.gold_dim_clientes").inputFiles()
    with pytest.raises(RefreshError, match="gold_dim_datas"):
        full_refresh(spark, root, on_step=stop)
    assert spark.table("gold.gold_dim_clientes").inputFiles() == before
    again = sorted(tuple(r) for r in full_refresh(spark, root).collect())
    assert again == clean
    assert spark.table("silver.silver_vendas").count() == dict((r[0], r[2]) for r in clean)["silver_vendas"]


def test_export_replaces_rows_and_keeps_views(spark, copy_of):
    root = copy_of()
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex[:8]};create=true"
    driver = "org.apache.derby.jdbc.EmbeddedDriver"
    first = {r.table_name: r.rows_written for r in jobs.export_marts_to_database(spark, root, url, driver=driver).collect()}
    assert len(first) == 9
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute("CREATE VIEW sales_view AS SELECT \"id_venda\" FROM gold_fct_vendas")
    second = {r.table_name: r.rows_written for r in jobs.export_marts_to_database(spark, root, url, driver=driver).collect()}
    assert first == second
    for name, rows in second.items():
        stored = spark.read.jdbc(url, name, properties={"driver": driver})
        assert stored.count() == rows, name
    for namespace, name in (("gold", "gold_dim_clientes"), ("gold_pricing", "gold_pricing_precos_competitividade")):
        exported = spark.read.jdbc(url, name, properties={"driver": driver})
        published = spark.table(f"{namespace}.{name}")
        assert exported.columns == published.columns
        assert rows_of(exported) == rows_of(published), name
    assert spark.read.jdbc(url, "sales_view", properties={"driver": driver}).count() == second["gold_fct_vendas"]
    conn.close()


def test_ad_hoc_query_binds_parameters_and_refuses_commands(spark, data_dir):
    full_refresh(spark, os.path.join(data_dir, "sf0.001"))
    low = answer_from_marts(spark, args={"min_revenue": 0}).collect()
    high = answer_from_marts(spark, args={"min_revenue": 10**9}).collect()
    assert sum(r.clientes for r in low) > 0 and high == []
    with pytest.raises(Exception):
        query_marts(spark, "DROP TABLE IF EXISTS gold_fct_vendas", {})
    with pytest.raises(AnalysisException):
        query_marts(spark, "SELECT * FROM no_such_table", {})


def test_store_error_names_table(spark):
    from pyspark.sql import functions as F

    from retailstar.refresh import LoadError, store_raw

    # A made-up source whose rows fail while being written.
    broken = spark.range(3).select(F.raise_error(F.lit("disk gone")).alias("x"))
    store_raw({"vendas": spark.range(2)})
    before = spark.table("raw.vendas").inputFiles()
    with pytest.raises(LoadError, match="clientes.*disk \\*\\*\\*"):
        store_raw({"vendas": spark.range(3), "clientes": broken}, secrets=["gone"])
    assert spark.table("raw.vendas").inputFiles() == before


def test_jobs_read_only_the_sources_they_use(spark, copy_of):
    root = copy_of(skip=("clientes", "produtos", "preco_competidores"))
    row = jobs.sales_kpis(spark, root).collect()[0]
    assert row.total_vendas > 0
    with pytest.raises(SourceError, match="clientes"):
        jobs.customer_segments(spark, root)


def test_query_may_end_in_a_comment(spark):
    assert query_marts(spark, "SELECT :n AS n -- a comment", {"n": 5}).first().n == 5


@pytest.mark.parametrize("fault", ["no column pais", "not Parquet"])
def test_load_refuses_one_bad_file_among_good_ones(spark, copy_of, fault):
    root = copy_of(skip=("clientes",))
    extract_load(spark, copy_of())
    before = {t: spark.table(f"raw.{t}").inputFiles() for t in ("vendas", "clientes")}
    customers = spark.read.parquet(os.path.join(copy_of(), "clientes.parquet"))
    folder = os.path.join(root, "clientes.parquet")
    customers.coalesce(1).write.parquet(folder)
    # A file deliberately made wrong for the test; it sorts last, so the schema comes from the good one.
    if fault == "not Parquet":
        with open(os.path.join(folder, "zz.parquet"), "wb") as file:
            file.write(b"no table" * 100)
    else:
        customers.limit(3).drop("pais").toPandas().to_parquet(os.path.join(folder, "zz.parquet"), coerce_timestamps="us")
    with pytest.raises(SourceError, match="clientes.*pais" if fault != "not Parquet" else "clientes"):
        extract_load(spark, root)
    assert {t: spark.table(f"raw.{t}").inputFiles() for t in before} == before


def test_sources_written_by_pandas_give_the_same_sales(spark, copy_of):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from retailstar.layers import Layers

    root, other = copy_of(), copy_of(skip=("vendas",))
    sales = pq.read_table(os.path.join(root, "vendas.parquet"))
    for name, kind in (("data_venda", pa.timestamp("ns")), ("id_produto", pa.float64()), ("id_cliente", pa.string())):
        sales = sales.set_column(sales.column_names.index(name), name, sales[name].cast(kind))
    pq.write_table(sales, os.path.join(other, "vendas.parquet"))
    expected, found = Layers(spark, root).silver_vendas, Layers(spark, other).silver_vendas
    columns = [c for c in expected.columns if c != "silver_processado_em"]
    assert expected.schema == found.schema
    assert rows_of(found, columns) == rows_of(expected, columns)


def test_thresholds_are_set_per_run(spark, copy_of):
    from retailstar.config import Params

    root = copy_of()
    jobs.full_refresh(spark, root, Params(vip_threshold=1, top_tier_threshold=0))
    segments = spark.table("gold_cs.gold_customer_success_clientes_segmentacao")
    assert {r[0] for r in segments.where("receita_total >= 1").select("segmento_cliente").distinct().collect()} == {"VIP"}
    assert {r.segmento_cliente for r in jobs.segment_summary(spark, root).collect()} != {"VIP"}


def test_reading_source_views_leaves_stored_tables_alone(spark, copy_of):
    root = copy_of()
    extract_load(spark, root)
    before = spark.table("raw.vendas").inputFiles()
    assert jobs.bronze_sales(spark, root).count() > 0
    assert spark.table("raw.vendas").inputFiles() == before
