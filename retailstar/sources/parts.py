"""Stored tables in parts, of which a change replaces only those that it touches.

A version of such a table is a catalog table partitioned by part, whose partitions point to the folders that hold the
parts. A new version points to new folders for the parts that changed and to the old folders for all
others, whose files are neither read nor written. Users read a view on the newest version. Switching it is one
change of metadata, so readers see a complete version, and a run that stops before leaves the table as it was.
One writer at a time may change a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.merge import part_rows
from retailstar.sources.catalog import COMPRESSION, drop_other_kind, ensure_namespace, quoted, version_location

#: Column that names the part of a row; tables are read without it.
PART = "_part"
_WRITTEN = "_written"
_VERSIONS = "versions"
_PROPERTY = "retailstar.version"
_SAFE_PART = re.compile(r"[A-Za-z0-9_.-]+")


def hash_part(key: str, parts: int) -> Column:
    """One of ``parts`` parts for every value of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


def range_part(key: str, width: int, parts: int) -> Column:
    """A part for every ``width`` consecutive numbers of ``key``, so that new numbers lie in few parts. Keys that
    aren't numbers are spread over ``parts`` others."""
    number = F.floor(F.col(key).try_cast("bigint") / width).cast("string")
    return F.coalesce(number, F.concat(F.lit("text-"), hash_part(key, parts)))


def current_version(spark: SparkSession, namespace: str, name: str) -> str | None:
    """The catalog table with the newest version, or None if the table isn't stored in parts."""
    if not spark.catalog.tableExists(f"{namespace}.{name}") or spark.catalog.getTable(f"{namespace}.{name}").tableType != "VIEW":
        return None
    properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{name}`").collect()}
    return properties.get(_PROPERTY)


def _partitions(spark: SparkSession, version: str) -> dict[str, str]:
    """Folder of every part, as written in the names of the partitions: one short row for each part."""
    rows = spark.sql(f"SHOW PARTITIONS {version}").collect()
    return dict(tuple(field.split("=", 1)[1] for field in r[0].split("/")) for r in rows)


def touched_parts(rows: DataFrame) -> list[str]:
    """The parts of ``rows``."""
    return sorted(counted_parts(rows))


def counted_parts(rows: DataFrame) -> dict[str, int]:
    """The parts of ``rows`` and how many rows each has."""
    found = part_rows(rows, PART)
    for part in found:
        if not _SAFE_PART.fullmatch(part):
            raise ValueError(f"'{part}' cannot name a part of a table")
    return found


def read_parts(spark: SparkSession, version: str | None, parts: Iterable[str]) -> DataFrame | None:
    """Rows of the given parts of a version; the others are not read."""
    return None if version is None else spark.table(version).where(F.col(PART).isin(list(parts))).drop(PART, _WRITTEN)


def write_parts(rows: DataFrame, namespace: str, name: str, parts: Iterable[str]) -> str:
    """Write a new version in which ``rows`` (with ``_part``) replace the given parts, and return its catalog table.

    Every given part must have rows. Readers do not see the version until :func:`publish_version`. Each task writes a
    file for every part that it has rows of, so rows are to come with few parts in a task."""
    spark = rows.sparkSession
    base, stamp = version_location(spark, namespace, name)
    rows.write.partitionBy(PART).option("compression", COMPRESSION).parquet(f"{base}/{stamp}")
    before = current_version(spark, namespace, name)
    written = (_partitions(spark, before) if before else {}) | dict.fromkeys(parts, stamp)
    ensure_namespace(spark, _VERSIONS)
    version = f"`{_VERSIONS}`.`{namespace}__{name}__{stamp.replace('-', '_')}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop(PART).schema)
    spark.sql(
        f"CREATE TABLE {version} ({columns}, `{PART}` STRING, `{_WRITTEN}` STRING) USING parquet "
        f"PARTITIONED BY (`{PART}`, `{_WRITTEN}`) LOCATION '{quoted(f'{base}/{stamp}')}'"
    )
    places = " ".join(
        f"PARTITION (`{PART}`='{part}', `{_WRITTEN}`='{at}') LOCATION '{quoted(f'{base}/{at}/{PART}={part}')}'" for part, at in written.items()
    )
    if places:
        spark.sql(f"ALTER TABLE {version} ADD {places}")
    return version


def publish_version(spark: SparkSession, namespace: str, name: str, version: str) -> DataFrame:
    """Let ``namespace.name`` show a version written by :func:`write_parts`."""
    ensure_namespace(spark, namespace)
    drop_other_kind(spark, namespace, name, "VIEW")
    columns = ", ".join(f"`{c}`" for c in spark.table(version).columns if c not in (PART, _WRITTEN))
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` TBLPROPERTIES ('{_PROPERTY}'='{version}') AS SELECT {columns} FROM {version}")
    return spark.table(f"{namespace}.{name}")


def ensure_parts(spark: SparkSession, namespace: str, name: str, part: Column) -> str | None:
    """The newest version of a table; one that was published whole is first cut into parts. None if there is no table."""
    if current_version(spark, namespace, name) is None and spark.catalog.tableExists(f"{namespace}.{name}"):
        spark.catalog.refreshTable(f"{namespace}.{name}")
        rows = spark.table(f"{namespace}.{name}").withColumn(PART, part)
        dealt = rows.hint("rebalance", F.col(PART))
        publish_version(spark, namespace, name, write_parts(dealt, namespace, name, touched_parts(rows)))
    return current_version(spark, namespace, name)
