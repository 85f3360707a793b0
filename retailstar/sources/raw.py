"""Reading the raw source tables.

Each source is one Parquet dataset (a file or a folder) named after the table. All
requested sources are resolved and their documented columns checked before anything is
written, and every error names the table that failed. Extra columns are kept.

Files written by pandas may hold times in nanoseconds, which Spark reads as whole numbers;
documented time columns that hold whole numbers are converted from nanoseconds since 1970.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from retailstar.config import SOURCE_COLUMNS, SOURCE_SCHEMAS

_NANOSECONDS_SETTING = "spark.sql.legacy.parquet.nanosAsLong"


class SourceError(RuntimeError):
    """A source table is missing, unreadable or lacks a documented column."""

    def __init__(self, table: str, message: str):
        super().__init__(f"source table '{table}': {message}")
        self.table = table


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _redact(text: str, secrets: Iterable[str]) -> str:
    for s in secrets:
        if s:
            text = text.replace(s, "***")
    return text


def failure_text(exc: BaseException, secrets: Iterable[str] = ()) -> str:
    """First line of the innermost cause of a failed read or write, without ``secrets``."""
    cause = getattr(exc, "java_exception", None)
    while cause is not None and cause.getCause() is not None:
        cause = cause.getCause()
    lines = str(exc if cause is None else cause.toString()).strip().splitlines()
    return _redact(lines[0] if lines else type(exc).__name__, secrets)


def validate_columns(df: DataFrame, name: str) -> DataFrame:
    missing = [c for c in SOURCE_COLUMNS[name] if c not in df.columns]
    if missing:
        raise SourceError(name, f"missing documented column(s) {', '.join(missing)}")
    return df


def check_files(df: DataFrame, name: str, options: Mapping[str, str] | None = None, secrets: Iterable[str] = ()) -> None:
    """Fail, naming the file, when one of the files behind ``df`` lacks a documented column.

    Spark reads such a column as NULL. Tasks count the values of every column by file, and only
    files with a column without any value have their footers read."""
    columns = SOURCE_COLUMNS[name]
    rows = df.select(F.input_file_name().alias("_file"), *columns)
    counts = rows.groupBy("_file").agg(*(F.count(c).alias(c) for c in columns))
    try:
        for row in counts.where(F.least(*columns) == 0).select("_file").toLocalIterator():
            path = unquote(row[0])
            present = df.sparkSession.read.options(**dict(options or {})).parquet(path).columns
            missing = [c for c in columns if c not in present]
            if missing:
                raise SourceError(name, f"file {_redact(path, secrets)} lacks documented column(s) {', '.join(missing)}")
    except SourceError:
        raise
    except Exception as exc:
        raise SourceError(name, f"cannot read its files: {failure_text(exc, secrets)}") from None


def keep_nanoseconds(spark: SparkSession) -> None:
    """Let the session read times in nanoseconds, which Spark otherwise refuses, as whole numbers."""
    spark.conf.set(_NANOSECONDS_SETTING, "true")


def from_nanoseconds(df: DataFrame, name: str) -> DataFrame:
    """``df`` with documented time columns converted where they hold nanoseconds since 1970."""
    times = {f.name for f in StructType.fromDDL(SOURCE_SCHEMAS[name]) if isinstance(f.dataType, TimestampNTZType)}
    found = [f.name for f in df.schema if f.name in times and isinstance(f.dataType, LongType)]
    since = "TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST((`{0}` - pmod(`{0}`, 1000)) DIV 1000 AS DECIMAL(20, 0)) / 1000000)"
    return df.withColumns({c: F.expr(since.format(c)) for c in found}) if found else df


def read_source(
    spark: SparkSession,
    root: str,
    name: str,
    options: Mapping[str, str] | None = None,
    secrets: Iterable[str] = (),
) -> DataFrame:
    """Read one source and check its documented columns.

    ``options`` are passed to the Parquet reader; options starting with ``fs.`` reach
    the Hadoop file system of this read only (object-store endpoint, credentials).
    Values listed in ``secrets`` never appear in error messages.
    """
    path = source_path(root, name)
    keep_nanoseconds(spark)
    try:
        df = spark.read.options(**dict(options or {})).parquet(path)
    except Exception as exc:
        raise SourceError(name, f"cannot read {_redact(path, secrets)}: {failure_text(exc, secrets)}") from None
    if name in SOURCE_COLUMNS:
        df = from_nanoseconds(validate_columns(df, name), name)
    return df


def read_sources(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = tuple(SOURCE_COLUMNS),
    options: Mapping[str, str] | None = None,
    secrets: Iterable[str] = (),
) -> dict[str, DataFrame]:
    """Resolve every named source (schema and documented columns) before returning."""
    secrets = tuple(secrets)
    return {n: read_source(spark, root, n, options, secrets) for n in names}
