"""Ad hoc read-only SQL over the star schema and marts, with bound parameters."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# An example question: customers and revenue per state above a revenue floor.
REVENUE_BY_STATE_SQL = """
SELECT estado, count(*) AS clientes, sum(receita_total) AS receita_total
FROM gold_customer_success_clientes_segmentacao
WHERE receita_total >= :min_revenue
GROUP BY estado
"""


def query_marts(
    spark: SparkSession,
    sql: str,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run one query with named parameters (``:name``) bound by Spark, never by text
    substitution. ``tables`` are exposed as temporary views under their names; without
    them the query reads the catalog. The statement is wrapped as a subquery, so only a
    query can run: commands and DDL fail to parse instead of executing. The closing
    bracket stands on its own line, so the statement may end in a comment."""
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(f"SELECT * FROM ({sql}\n) AS answer", args=dict(args or {}))
