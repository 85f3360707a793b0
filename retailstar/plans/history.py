"""Versions of customers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators import latest_per_key
from retailstar.plans.silver import typed_customers


def customer_history(clientes: DataFrame) -> DataFrame:
    """Every version of each customer with its period of validity.

    Rows with the same registration time are one version, the one that the current customers would show. Those without
    a time are one version before all others. Neighbouring versions with the same name, state and country are one period.
    ``valido_ate`` is exclusive and NULL for the current version. Join past sales on the customer where the time of
    sale lies in the period; earlier ones belong to ``versao`` 1."""
    shown = ["nome_cliente", "estado", "pais"]
    versions = latest_per_key(typed_customers(clientes).drop("_key"), ["id_cliente", "data_cadastro"], shown)
    in_order = Window.partitionBy("id_cliente").orderBy(F.asc_nulls_first("data_cadastro"))
    now = F.struct(*shown)
    changed = versions.withColumn("_before", F.lag(now).over(in_order)).where(~F.col("_before").eqNullSafe(now))
    until = F.lead("data_cadastro").over(in_order)
    return changed.select(
        "id_cliente",
        F.row_number().over(in_order).cast("bigint").alias("versao"),
        *shown,
        F.col("data_cadastro").alias("valido_de"),
        until.alias("valido_ate"),
        until.isNull().alias("atual"),
    )
