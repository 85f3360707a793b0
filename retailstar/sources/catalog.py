"""Publishing tables and views in the session catalog.

A table is published by writing its rows to a new version folder under the warehouse
and then pointing the catalog table at that folder. The switch is one metadata change,
so readers see either the complete previous version or the complete new one, and a
run that stops half-way leaves the published table untouched. Tables are external:
dropping or repointing one never deletes data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailstar.sources.workspace import new_run_id, warehouse_dir

# Namespaces of the published layers.
LAYER_NAMESPACES = {
    "raw": "raw",
    "bronze": "bronze",
    "silver": "silver",
    "gold": "gold",
    "sales": "gold_sales",
    "customers": "gold_cs",
    "pricing": "gold_pricing",
}


#: Compression of stored tables. Ids and keys, most of their bytes, shrink little with Spark's default.
COMPRESSION = "zstd"


def quoted(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")


def drop_other_kind(spark: SparkSession, namespace: str, name: str, kind: str) -> None:
    """Drop ``namespace.name`` if it is a table where a view is wanted (``kind`` VIEW) or the other way
    round. Its files stay."""
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        is_view = spark.catalog.getTable(f"{namespace}.{name}").tableType == "VIEW"
        if is_view != (kind == "VIEW"):
            spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} `{namespace}`.`{name}`")


def version_location(spark: SparkSession, namespace: str, name: str, root: str | None = None) -> tuple[str, str]:
    """The folder of a table's versions and a new name for one."""
    base = (root or warehouse_dir(spark)).rstrip("/")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base}/{namespace}.db/{name}", f"v-{stamp}-{new_run_id()}"


def register_table(
    spark: SparkSession, namespace: str, name: str, location: str, schema: StructType | None = None
) -> DataFrame:
    """Point ``namespace.name`` at the Parquet data in ``location`` (create or repoint).
    ``schema`` is the data's schema when known; otherwise it is read from the files."""
    ensure_namespace(spark, namespace)
    drop_other_kind(spark, namespace, name, "TABLE")
    fq = f"`{namespace}`.`{name}`"
    if spark.catalog.tableExists(f"{namespace}.{name}"):
        current = spark.table(f"{namespace}.{name}").schema
        fresh = schema if schema is not None else spark.read.parquet(location).schema
        if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in fresh]:
            spark.sql(f"ALTER TABLE {fq} SET LOCATION '{quoted(location)}'")
            spark.sql(f"REFRESH TABLE {fq}")
            return spark.table(f"{namespace}.{name}")
        spark.sql(f"DROP TABLE {fq}")
    spark.sql(f"CREATE TABLE {fq} USING parquet LOCATION '{quoted(location)}'")
    return spark.table(f"{namespace}.{name}")


def write_version(
    df: DataFrame,
    namespace: str,
    name: str,
    root: str | None = None,
    observation: Observation | None = None,
) -> str:
    """Write ``df`` as a new version of ``namespace.name`` and return its folder.

    Readers do not see it until :func:`register_table` switches the table to it. When
    ``observation`` is given, the row count is collected during the write as ``rows``
    (no second pass over the data).
    """
    location = "/".join(version_location(df.sparkSession, namespace, name, root))
    out = df if observation is None else df.observe(observation, F.count(F.lit(1)).alias("rows"))
    out.write.mode("errorifexists").option("compression", COMPRESSION).parquet(location)
    return location


def publish_table(df: DataFrame, namespace: str, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``namespace.name``, switch the table to it and
    return the published table."""
    return register_table(df.sparkSession, namespace, name, write_version(df, namespace, name, root), df.schema)


def publish_view(spark: SparkSession, namespace: str, name: str, select_sql: str) -> DataFrame:
    """Create or replace a catalog view; it reads its sources at query time."""
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS {select_sql}")
    return spark.table(f"{namespace}.{name}")
