"""Sources whose files disagree on the types of their columns.

Exports of dataframes store whole numbers as floating point once a value is missing, or ids as text,
and differ from file to file. Spark reads a folder with one schema, so files are grouped by their types,
each group is read with its own, and the columns are cast before the groups are put together.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StructType

from retailstar.config import SOURCE_COLUMNS, SOURCE_SCHEMAS
from retailstar.functions import id_text, to_int, to_money
from retailstar.sources.raw import SourceError, failure_text, from_nanoseconds, keep_nanoseconds, source_path, validate_columns


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Parquet files of a source in order of their names. Only names are read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    return sorted(r["path"] for r in listed.load(path).select("path").collect())


def files_by_type(spark: SparkSession, files: Iterable[str]) -> list[tuple[StructType, list[str]]]:
    """``files`` grouped by the types in their footers.

    Tasks read the footers of many files at once and compare them. Files that disagree are halved
    and tried again, so that files of one type, which mostly follow each other, cost few attempts."""
    groups: dict[str, tuple[StructType, list[str]]] = {}
    waiting = [list(files)]
    while waiting:
        part = waiting.pop()
        if not part:
            continue
        try:
            schema = spark.read.option("mergeSchema", "true").parquet(*part).schema
        except Exception:
            if len(part) == 1:  # not a matter of types: the file cannot be read
                raise
            middle = len(part) // 2
            waiting += [part[middle:], part[:middle]]
            continue
        types = json.dumps(sorted((f.name, f.dataType.simpleString()) for f in schema))
        groups.setdefault(types, (schema, []))[1].extend(part)
    return list(groups.values())


def documented_value(name: str, documented: DataType, found: DataType) -> Column:
    """A source column in its documented type, whatever type a file gives it. Ids become text."""
    column = F.col(name)
    if name.startswith("id_"):
        return id_text(name)
    if isinstance(found, FractionalType) and found.typeName() in ("double", "float"):
        column = F.when(~F.isnan(column), column)
    kind = documented.typeName()
    if kind == "decimal":
        return to_money(column)
    return to_int(column, found) if kind == "integer" else column.cast(documented)


def read_mixed_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The documented columns of one source with one type each: ids as trimmed text (blank is NULL, whole numbers
    have no fraction), quantities as integers, prices with two decimals, times without a zone, other text unchanged.
    All rows are kept. A file without a documented column fails the read."""
    keep_nanoseconds(spark)
    documented = StructType.fromDDL(SOURCE_SCHEMAS[name])
    try:
        groups = files_by_type(spark, data_files(spark, source_path(root, name)))
    except Exception as exc:
        raise SourceError(name, f"cannot read its files: {failure_text(exc)}") from None
    if not groups:
        raise SourceError(name, "has no files")
    parts = []
    for schema, files in groups:
        df = from_nanoseconds(validate_columns(spark.read.schema(schema).parquet(*files), name), name)
        parts.append(df.select(*(documented_value(f.name, f.dataType, df.schema[f.name].dataType).alias(f.name) for f in documented)))
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def read_mixed_sources(spark: SparkSession, root: str, names: Iterable[str] = tuple(SOURCE_COLUMNS)) -> Mapping[str, DataFrame]:
    """Every named source; all are resolved before any is stored."""
    return {name: read_mixed_source(spark, root, name) for name in names}
