"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; its result is written as Parquet and
read again as the ``docs`` of the next. All but the last return the columns of ``docs``.

A document without an id, or whose id another row has too, is judged by its text like any other and keeps its
id. Among equal or similar documents, one with an id of its own is kept before these; of repeated rows one is kept.
An empty table gives an empty result, and columns may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm import exact_dedup, jobs, language, mixing, ngram_join
from retailstar.llm.components import stored


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in docs.columns]


def _free_name(docs: DataFrame) -> str:
    """A column name that ``docs`` doesn't use."""
    return "own_id" + "_" * max(map(len, docs.columns))


def _with_keys(docs: DataFrame, sign: int = 1) -> DataFrame:
    """``docs`` with an id for every row, none twice, and the id it came with in a last column.

    Only rows without an id of their own get a new one. It follows from the row's content, so it is the same
    whenever the plan runs; it lies above all others, or below with ``sign`` -1."""
    own = _free_name(docs)
    shared = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or doc_id is null").select(F.col("doc_id").alias(own))
    if shared.isEmpty():
        return docs.withColumn(own, F.col("doc_id"))
    same = F.col("doc_id").eqNullSafe(F.col(own))
    content = F.xxhash64(*_columns(docs))
    copy = F.row_number().over(Window.partitionBy(content).orderBy(F.lit(1)))
    key = (F.xxhash64(content, copy).bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(1 << 61)) * sign
    alone = docs.join(shared, same, "left_anti").withColumn(own, F.col("doc_id"))
    others = docs.join(shared, same, "left_semi").select("*", F.col("doc_id").alias(own), key.alias(own + "_"))
    return alone.unionByName(others.withColumn("doc_id", F.col(own + "_")).drop(own + "_"))


def _own_ids(docs: DataFrame) -> DataFrame:
    """Undo ``_with_keys``."""
    *columns, own = docs.columns
    return docs.select(*(F.col(own).alias(c) if c == "doc_id" else F.col(f"`{c}`") for c in columns))


def _only(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs``, made by ``_with_keys``, whose key is in ``kept`` (column ``id``)."""
    return _own_ids(docs.join(kept.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(*_columns(docs)))


def keep_identified_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents without a recognisable language: no text, no letters, or words whose likeliest
    languages have a mean probability below one half. Documents in several languages stay."""
    model = language.train(docs.where(~jobs.held_out()))
    docs = _with_keys(docs)
    found = language.predict(docs, model)
    return _only(docs, found.where((F.col("language") != language.UNDETERMINED) & (F.col("certainty") >= 0.5)))


def drop_identical(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of identical documents keep the one with the largest id."""
    docs = _with_keys(docs, -1)
    return _only(docs, exact_dedup.exact_dedup(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each component of near-duplicate documents keep the one with the smallest id."""
    docs = _with_keys(docs)
    return _only(docs, ngram_join.near_duplicates(docs).where("id = component_id"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out or repeat documents so that the sources have their target weights."""
    docs = _with_keys(docs)
    taken = mixing.mix_sources(docs).where("copies > 0").select(F.col("id").alias("doc_id"), "copies")
    whole = docs.select("doc_id", F.struct(*_columns(docs)).alias("row"))
    repeated = whole.join(taken, "doc_id").select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return _own_ids(repeated.select("row.*"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, as counts and digests."""
    return jobs.token_id_digests(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact deduplication", drop_identical),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
