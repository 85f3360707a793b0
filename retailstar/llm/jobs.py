"""The corpus operators applied to the tables of a folder.

Every job takes ``(spark, root)``, reads whole tables from ``root`` and returns a DataFrame with
``doc_id`` (or another key) and what the operator found; long results such as ids and texts are
returned as digests. Jobs that tokenize look for vocabulary files in ``tokenizer_dir``, by default
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (
    boilerplate,
    bpe,
    centroids,
    chat,
    exact_dedup,
    language,
    main_text,
    manifest,
    mixing,
    ngram_join,
    quality,
    substrings,
    token_counts,
)
from retailstar.sources.raw import source_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
#: Tokens of a training sequence; longer texts have to be cut.
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(root, name))


def _in_folder(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def conversation_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations and read them back: digests of all turns and of the trained texts."""
    ranks = bpe.ByteBpe.read(turns.sparkSession, _in_folder(tokenizer_dir, RANKS_FILE))
    read = chat.read_back(chat.format_conversations(turns, ranks), ranks)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        F.col("conv").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(told).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        _sha256(trained).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        F.size("ids").cast("long").alias("n_tokens"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose word shingles are at least 75% alike."""
    found = ngram_join.near_duplicates(_table(spark, root, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics, compression ratios and verdict per document."""
    return quality.quality_rules(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def page_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Web pages without the lines their site repeats."""
    pages = _table(spark, root, "pages").select(
        "page_id", F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)).alias("host"), boilerplate.visible_lines(F.col("html")).alias("text")
    )
    pages = pages.withColumn("host", F.nullif("host", F.lit("")))
    return boilerplate.drop_boilerplate(pages).withColumnRenamed("id", "page_id")


def document_token_ids(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode documents and decode the ids: token count and digests of both."""
    return token_id_digests(_table(spark, root, "documents"), tokenizer_dir)


def token_id_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    ranks = bpe.ByteBpe.read(docs.sparkSession, _in_folder(tokenizer_dir, RANKS_FILE))
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed quarter of all documents, which language models never learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, root, "documents")
    model = language.train(docs.where(~held_out()))
    return language.predict(docs, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("language").alias("lang_pred"), "score"
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often a mix of all sources, weighed 5, 2, 1 in turn, takes every document."""
    return mixing.mix_sources(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages that an earlier document has: word counts and digest of the rest."""
    found = substrings.remove_repeated_passages(_table(spark, root, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["stop"] - span["start"])
    return found.select(F.col("id").alias("doc_id"), "n_words", gone.alias("n_removed"), _sha256(F.col("kept_text")).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens per document, and whether it is longer than a training sequence."""
    definition = token_counts.read_tokenizer(_in_folder(tokenizer_dir, TOKENIZER_FILE))
    found = token_counts.token_counts(_table(spark, root, "documents"), definition)
    return found.withColumnRenamed("id", "doc_id").withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical documents and the row of each that stays."""
    return exact_dedup.exact_dedup(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, how far it lies from its centroid, and a digest of the centroid."""
    found = centroids.cluster_vectors(_table(spark, root, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        _sha256(F.array_join(F.col("centroid").cast("array<string>"), ",")).alias("centroid_sha256"),
    )


def document_manifest(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Digests and proof of every document, and whether it is still the published one as received."""
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return manifest.dataset_manifest(docs, received=received).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        _sha256(siblings).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
        F.size("path").alias("levels"),
    )


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page."""
    found = main_text.extract_main_text(_table(spark, root, "pages")).withColumnRenamed("id", "page_id")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
