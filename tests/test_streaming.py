"""Streaming jobs on files written by the test: restarts pick up only new files,
results equal the batch jobs, and a file without a documented column is refused."""

from __future__ import annotations

import os
import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from retailstar.config import SOURCE_COLUMNS
from retailstar.layers import Layers
from retailstar.plans import audits
from retailstar.plans.silver import AUDIT
from retailstar.plans.upserts import PartSizes, stored_table
from retailstar.sources.raw import SourceError
from retailstar.streaming import jobs as streams
from retailstar.streaming.batch_log import append_batch
from tests.conftest import rows_of

# Small parts, so that a small batch leaves most of them alone.
SIZES = PartSizes(sale_ids=500, price_days=60, others=4)


@pytest.fixture()
def waves(spark, scratch, data_dir):
    """Sales of sf0.001 split in two halves by id parity, landed one after the other."""
    root = os.path.join(data_dir, "sf0.001")
    vendas = spark.read.parquet(os.path.join(root, "vendas.parquet")).select(*SOURCE_COLUMNS["vendas"])
    base = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    halves = [vendas.where(F.coalesce(F.col("id_venda"), F.lit(0)) % 2 == i) for i in (0, 1)]

    def land(i):
        halves[i].repartition(2).write.mode("append").parquet(os.path.join(base, "landing"))

    return root, base, land, vendas


def test_ingest_exactly_once_across_restart(spark, waves):
    root, base, land, vendas = waves
    table, ckpt = os.path.join(base, "raw"), os.path.join(base, "ckpt")
    land(0)
    streams.ingest_sales(spark, os.path.join(base, "landing"), table, ckpt, 1)
    land(1)
    streams.ingest_sales(spark, os.path.join(base, "landing"), table, ckpt, 1)
    streams.ingest_sales(spark, os.path.join(base, "landing"), table, ckpt, 1)
    assert rows_of(streams.ingested_sales(spark, table)) == rows_of(vendas)


def test_new_checkpoint_adds_rows_and_replays_add_none(spark, waves):
    root, base, land, vendas = waves
    first, second = os.path.join(base, "first"), os.path.join(base, "second")
    parts = [vendas.where(F.coalesce(F.col("id_venda"), F.lit(0)) % 2 == i) for i in (0, 1)]
    for part, landing in zip(parts, (first, second), strict=True):
        part.coalesce(1).write.parquet(landing)
        for job, table in ((streams.ingest_sales, "raw"), (streams.quarantine_sales, "bad")):
            job(spark, landing, os.path.join(base, table), f"{landing}-{table}")
    raw = os.path.join(base, "raw")
    assert rows_of(streams.ingested_sales(spark, raw)) == rows_of(vendas)
    assert rows_of(streams.quarantined_sales(spark, os.path.join(base, "bad"))) == rows_of(audits.rejected_sales(vendas))
    assert not append_batch(parts[0], raw, f"{first}-raw", 0)


def test_ingest_refuses_file_without_documented_column(spark, waves):
    root, base, land, vendas = waves
    # A file deliberately missing a documented column, made for the test.
    vendas.drop("canal_venda").limit(5).write.parquet(os.path.join(base, "landing"))
    with pytest.raises(Exception, match="canal_venda"):
        streams.ingest_sales(spark, os.path.join(base, "landing"), os.path.join(base, "raw"), os.path.join(base, "c"))
    assert streams.ingested_sales(spark, os.path.join(base, "raw")).count() == 0
    assert issubclass(SourceError, RuntimeError)


def test_refused_file_loses_no_rows_once_it_is_replaced(spark, waves):
    root, base, land, vendas = waves
    landing, name = os.path.join(base, "landing"), f"v_{uuid.uuid4().hex[:8]}"
    land(0)
    # A file deliberately missing the sale id, made for the test; it is replaced by a whole one afterwards.
    rows = vendas.where("id_venda % 2 = 1").coalesce(1)
    files = {}
    for kind, written in (("broken", rows.drop("id_venda")), ("whole", rows)):
        written.write.parquet(os.path.join(base, kind))
        files[kind] = next(os.path.join(base, kind, f) for f in os.listdir(os.path.join(base, kind)) if f.endswith(".parquet"))
    shutil.copy(files["broken"], os.path.join(landing, "late.parquet"))
    for _ in range(2):
        with pytest.raises(Exception, match="id_venda"):
            streams.keep_silver_sales(spark, landing, os.path.join(base, "c"), "stream_test", name)
    assert not spark.catalog.tableExists(f"stream_test.{name}")
    shutil.copy(files["whole"], os.path.join(landing, "late.parquet"))
    streams.keep_silver_sales(spark, landing, os.path.join(base, "c"), "stream_test", name)
    expected = Layers(spark, root).silver_vendas.drop(AUDIT)
    assert rows_of(spark.table(f"stream_test.{name}"), expected.columns) == rows_of(expected)


def test_streams_equal_batch_jobs(spark, waves):
    root, base, land, vendas = waves
    landing = os.path.join(base, "landing")
    run = uuid.uuid4().hex[:8]
    for i in (1, 0):
        land(i)
        streams.keep_silver_sales(spark, landing, os.path.join(base, "c1"), "stream_test", f"s_{run}", sizes=SIZES, max_files_per_trigger=1)
        streams.keep_sales_by_hour(spark, landing, os.path.join(base, "c2"), f"h_{run}_", sizes=SIZES, max_files_per_trigger=1)
        streams.quarantine_sales(spark, landing, os.path.join(base, "q"), os.path.join(base, "c3"), 1)
    layers = Layers(spark, root)
    cols = [c for c in layers.silver_vendas.columns if c != AUDIT]
    for namespace, name in (("stream_test", f"s_{run}"), (f"h_{run}_silver", "silver_vendas")):
        assert rows_of(stored_table(spark, namespace, name), cols) == rows_of(layers.silver_vendas, cols)
    assert rows_of(stored_table(spark, f"h_{run}_gold_sales", "gold_sales_vendas_temporais")) == rows_of(layers.vendas_temporais)
    assert rows_of(streams.quarantined_sales(spark, os.path.join(base, "q"))) == rows_of(audits.rejected_sales(layers.raw["vendas"]))


def test_competitor_price_stream_equals_batch(spark, scratch, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    precos = spark.read.parquet(os.path.join(root, "preco_competidores.parquet"))
    base, name = os.path.join(scratch, f"pstream-{uuid.uuid4().hex[:8]}"), f"p_{uuid.uuid4().hex[:8]}"
    late = F.coalesce(F.hour("data_coleta") < 12, F.lit(True))
    # Later observations land first, so late rows must not replace newer ones.
    for wave in (precos.where(~late), precos.where(late)):
        wave.write.mode("append").parquet(os.path.join(base, "landing"))
        streams.keep_competitor_prices(spark, os.path.join(base, "landing"), os.path.join(base, "c"), "stream_test", name)
    expected = Layers(spark, root).silver_preco_competidores.drop(AUDIT)
    assert rows_of(stored_table(spark, "stream_test", name), expected.columns) == rows_of(expected)
