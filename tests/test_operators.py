"""Operators against brute-force Python versions on small generated rows, with NULLs,
ties and repeated keys."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from retailstar.functions import clean_label, slug_label, title_case, title_label, upper_label
from retailstar.operators import Check, global_rank, infer_members, latest_per_key, run_checks, top_n


def test_text_cleaning(spark):
    rows = [
        ("guiné-bissau",), ("melhor_preco.com",), ("  super  OFERTAS ",), ("3m loja",), ("-abc",),
        ("",), ("   ",), (None,), ("NAO_INFORMADO",), ("x\u00a0",), ("Loja Física",),
    ]
    df = spark.createDataFrame(rows, "s STRING")
    out = df.select(
        title_case(F.trim("s")).alias("t"), title_label("s").alias("tl"), clean_label("s").alias("c"),
        upper_label("s").alias("u"), slug_label("s").alias("g"),
    ).collect()
    assert [r.t for r in out[:5]] == ["Guiné-Bissau", "Melhor_Preco.Com", "Super  Ofertas", "3m Loja", "-Abc"]
    assert [r.tl for r in out[5:9]] == ["NAO_INFORMADO", "NAO_INFORMADO", "NAO_INFORMADO", "Nao_Informado"]
    assert out[9].c == "x\u00a0"  # a no-break space is not trimmed
    assert out[2].g == "super__ofertas" and out[10].g == "loja_física" and out[7].g == "NAO_INFORMADO"
    assert out[2].u == "SUPER  OFERTAS" and out[8].c == "NAO_INFORMADO"


def _random_rows(n, keys, seed):
    rnd = random.Random(seed)
    return [
        (rnd.randrange(keys), rnd.choice([None, 1, 2, 3]), rnd.choice([None, "a", "b", "c"]), rnd.randrange(3))
        for _ in range(n)
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_latest_per_key_matches_brute_force(spark, seed):
    rows = _random_rows(400, 25, seed)
    df = spark.createDataFrame(rows, "k INT, t INT, n STRING, v INT").repartition(7)
    got = {r.k: (r.t, r.n, r.v) for r in latest_per_key(df, ["k"], ["t", "n"]).collect()}

    def sort_key(row):  # NULL is smallest
        return tuple((x is not None, x if x is not None else 0) for x in row[1:])

    expected = {}
    for row in rows:
        if row[0] not in expected or sort_key(row) > sort_key((row[0], *expected[row[0]])):
            expected[row[0]] = row[1:]
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_global_rank_matches_sorted_positions(spark, partitions):
    rnd = random.Random(partitions)
    rows = [(f"c{i:04d}", rnd.choice([10, 20, 20, 30, 5000])) for i in range(600)]
    df = spark.createDataFrame(rows, "id STRING, revenue INT").repartition(partitions)
    ranked = global_rank(df, [F.desc("revenue"), F.asc("id")], "rank").collect()
    expected = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
    assert {r.id: r.rank for r in ranked} == expected
    assert sorted(r.rank for r in ranked) == list(range(1, 601))


def test_global_rank_empty(spark):
    df = spark.createDataFrame([], "id STRING, revenue INT")
    assert global_rank(df, [F.desc("revenue")], "rank").collect() == []


def test_top_n(spark):
    rows = [(f"p{i}", i % 7) for i in range(50)]
    df = spark.createDataFrame(rows, "id STRING, units INT").repartition(4)
    got = [(r.rank, r.id) for r in top_n(df, [F.desc("units"), F.asc("id")], 5, "rank").collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))[:5]
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_infer_members(spark):
    dim = spark.createDataFrame([("1", "a"), ("2", "b")], "id STRING, name STRING")
    refs = spark.createDataFrame([("2",), ("3",), ("3",), (None,)], "id STRING")
    out = infer_members(dim, refs, "id", {"name": F.concat(F.lit("missing "), F.col("id"))})
    assert sorted(tuple(r) for r in out.collect()) == [("1", "a"), ("2", "b"), ("3", "missing 3")]


def test_checks_count_violations(spark):
    child = spark.createDataFrame(
        [("1", "x"), ("1", "y"), ("2", None), (None, "x"), ("9", "z"), ("9", "z")], "k STRING, v STRING"
    )
    parent = spark.createDataFrame([("1",), ("2",)], "k STRING")
    checks = [
        Check("child", "k", "unique"),
        Check("child", "k", "not_null"),
        Check("child", "v", "not_null"),
        Check("child", "v", "accepted_values", values=("x", "y")),
        Check("child", "k", "relationships", parent=("parent", "k")),
    ]
    got = {(r.column_name, r.check_name): r.failures for r in run_checks({"child": child, "parent": parent}, checks).collect()}
    assert got == {
        ("k", "unique"): 2,
        ("k", "not_null"): 1,
        ("v", "not_null"): 1,
        ("v", "accepted_values"): 1,
        ("k", "relationships"): 2,
    }


def test_title_case_forms_agree(spark, data_dir):
    from retailstar.functions.text import title_case_pieces

    names = None
    for scale in ("sf0.01", "odd"):
        for table, column in (("preco_competidores", "nome_concorrente"), ("clientes", "pais"), ("clientes", "nome_cliente")):
            df = spark.read.parquet(f"{data_dir}/{scale}/{table}.parquet").select(F.trim(F.col(column)).alias("s"))
            names = df if names is None else names.unionByName(df)
    extra = spark.createDataFrame([("a\u0001 b-c",), ("x.y z",), ("",), (None,)], "s STRING")
    names = names.unionByName(extra).distinct()
    assert names.where(~title_case("s").eqNullSafe(title_case_pieces("s"))).count() == 0


def test_scale_settings_grow_with_input():
    from retailstar.session import MB, MOST_PARTITIONS, scale_settings

    small = scale_settings(10 * MB, 8)
    large = scale_settings(100 * 1024 * 1024 * MB, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    middle = scale_settings(100 * 1024 * MB, 800)
    assert int(middle["spark.sql.shuffle.partitions"]) == 4 * 100 * 1024 // 128
    assert int(large["spark.sql.shuffle.partitions"]) == MOST_PARTITIONS
    assert int(large["spark.sql.files.maxPartitionBytes"]) == 256 * MB
    assert small["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_ids_read_the_same_from_any_type(spark):
    from retailstar.functions import id_text

    def texts(values, kind):
        rows = spark.createDataFrame([(v,) for v in values], f"id {kind}")
        return [r[0] for r in rows.select(id_text("id")).collect()]

    assert texts([7, 12345678, None], "bigint") == ["7", "12345678", None]
    assert texts([7.0, 12345678.0, float("nan")], "double") == ["7", "12345678", None]
    assert texts([" 7 ", "12345678", "  "], "string") == ["7", "12345678", None]
