"""Refreshes that are refused, tables as earlier refreshes published them, and what changed between two."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from retailstar import published
from retailstar.config import SOURCE_COLUMNS
from retailstar.plans.silver import AUDIT
from retailstar.refresh import GOLD_TABLES, MART_TABLES, SILVER_TABLES, RefreshError, full_refresh, write_layer
from retailstar.sources.workspace import warehouse_dir
from tests.conftest import rows_of

STORED = SILVER_TABLES + GOLD_TABLES + MART_TABLES


@pytest.fixture()
def deliver(spark, scratch, data_dir):
    """A copy of the sources with only the rows that a condition by table name chooses."""
    root = os.path.join(data_dir, "sf0.001")

    def write(**chosen):
        folder = os.path.join(scratch, f"delivery-{uuid.uuid4().hex[:8]}")
        for name in SOURCE_COLUMNS:
            spark.read.parquet(f"{root}/{name}.parquet").where(chosen.get(name, "true")).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return write


def published_rows(spark):
    return {name: rows_of(spark.table(f"{ns}.{name}")) for _, ns, name, _ in STORED}


def test_failing_table_ends_the_writes_of_its_layer(spark):
    name = f"slow_{uuid.uuid4().hex[:8]}"
    slow = spark.range(20_000_000_000).agg(F.max(F.xxhash64("id")).alias("x"))
    tables = [("silver", "silver", name, "slow"), ("silver", "silver", "broken", "broken")]

    def stop(table):
        if table == "broken":
            while not spark.sparkContext.statusTracker().getActiveJobsIds():  # until the other table is being written
                time.sleep(0.1)
            raise ValueError("stopped")

    with pytest.raises(RefreshError, match="broken"):
        write_layer(SimpleNamespace(spark=spark, slow=slow), tables, stop)
    assert not glob.glob(f"{warehouse_dir(spark).removeprefix('file:')}/silver.db/{name}/*/_SUCCESS")
    assert spark.range(3).count() == 3
