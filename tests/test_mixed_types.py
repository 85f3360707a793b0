"""Ids and files of any type give the same tables as plain sources."""

from __future__ import annotations

import math
import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.config import SOURCE_COLUMNS
from retailstar.layers import Layers
from retailstar.plans import audits, silver, upserts
from retailstar.plans.silver import AUDIT
from retailstar.sources.raw import SourceError, read_source
from tests.conftest import duck_connect, rows_of

SILVER = ("silver_vendas", "silver_clientes", "silver_produtos", "silver_preco_competidores")


def silver_rows(layers):
    return {t: rows_of(getattr(layers, t).drop(AUDIT)) for t in SILVER}


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def plain(spark, odd):
    return silver_rows(Layers(spark, odd))


def with_ids(df, change):
    return df.withColumns({c: change(F.col(c)) for c in df.columns if c.startswith("id_")})


# Made up: the same ids as text padded in different ways, NULL ids blank, and as floating point, NULL ids NaN.
def padded(c):
    pads = F.array(F.lit(""), F.lit(" "), F.lit("  "))
    return F.coalesce(F.concat(F.element_at(pads, (F.rand(1) * 3).cast("int") + 1), c.cast("string"), F.lit(" ")), F.lit("  "))


def as_double(c):
    return F.coalesce(c.cast("double"), F.lit(math.nan))


@pytest.mark.parametrize("change", [padded, as_double])
def test_silver_tables_do_not_depend_on_the_type_of_ids(spark, odd, plain, change):
    raw = {t: with_ids(read_source(spark, odd, t), change) for t in SOURCE_COLUMNS}
    assert silver_rows(Layers(spark, "", raw=raw)) == plain
    assert rows_of(upserts.merge_sales(None, silver.silver_sales(raw["vendas"])).drop(AUDIT)) == plain["silver_vendas"]
    conflicts = audits.sales_version_conflicts(read_source(spark, odd, "vendas"))
    assert rows_of(audits.sales_version_conflicts(raw["vendas"]).drop("distinct_rows")) == rows_of(conflicts.drop("distinct_rows"))


@pytest.fixture()
def mixed(scratch, odd):
    """Made up: every source in three files of different types, as exports of dataframes leave them."""
    root = os.path.join(scratch, f"mixed-{uuid.uuid4().hex[:8]}")
    for name in SOURCE_COLUMNS:
        table = pq.read_table(os.path.join(odd, f"{name}.parquet"))
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        place = pa.array(range(table.num_rows))
        for part in range(3):
            rows = table.filter(pc.equal(pc.subtract(place, pc.multiply(pc.divide(place, 3), 3)), part))
            for i, field in enumerate(table.schema if part else []):
                column = rows[field.name]
                if pa.types.is_timestamp(field.type):
                    column = column.cast(pa.timestamp("ns"))
                elif part == 1 and not pa.types.is_string(field.type):
                    column = pc.fill_null(column.cast(pa.float64()), math.nan)
                elif part == 2 and field.name.startswith("id_"):
                    column = pc.fill_null(pc.binary_join_element_wise(" ", column.cast(pa.string()), " ", ""), "  ")
                rows = rows.set_column(i, field.name, column)
            pq.write_table(rows, os.path.join(root, f"{name}.parquet", f"{part}.parquet"))
    return root


def profile_by_hand(odd):
    con, expected = duck_connect(odd), []
    kinds = {"quantidade": "int", "preco": "decimal(10,2)", "data": "timestamp_ntz"}
    for table, columns in SOURCE_COLUMNS.items():
        for c in columns:
            kind = kinds.get(c.split("_")[0], "string")
            value = f"CAST({c} AS VARCHAR)" if kind == "string" else c
            shown = {"timestamp_ntz": "strftime({}, '%Y-%m-%d %H:%M:%S.%f')"}.get(kind, "CAST({} AS VARCHAR)")
            row = con.execute(
                f"SELECT count(*), count(*) - count({c}), count(DISTINCT {value}), {shown.format(f'min({value})')}, {shown.format(f'max({value})')} FROM {table}"
            ).fetchone()
            expected.append((table, c, kind, *row))
    return sorted(expected, key=repr)


def test_files_of_different_types_load_into_documented_ones(spark, odd, plain, mixed):
    assert rows_of(jobs.load_mixed_type_sources(spark, mixed)) == profile_by_hand(odd)
    typed = {t: spark.table(f"typed.{t}") for t in SOURCE_COLUMNS}
    assert silver_rows(Layers(spark, "", raw=typed)) == plain
    jobs.load_mixed_type_sources(spark, mixed)  # replaces the tables, adds nothing
    assert spark.table("typed.vendas").count() == read_source(spark, odd, "vendas").count()


def test_file_without_a_documented_column_is_refused(spark, mixed):
    path = os.path.join(mixed, "produtos.parquet", "1.parquet")
    pq.write_table(pq.read_table(path).drop_columns(["marca"]), path)
    with pytest.raises(SourceError, match="produtos.*marca"):
        jobs.load_mixed_type_sources(spark, mixed)
