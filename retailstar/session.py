"""Session settings sized to the data.

Shuffle partitions are sized so each holds about ``target_partition_bytes`` of shuffled
data (AQE then coalesces small ones and splits skewed ones); scan splits are capped so a
task reads a bounded slice of Parquet. These settings only shape parallelism: results
never depend on them.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024
#: Beyond this number partitions grow instead, since the driver keeps track of every shuffle block.
MOST_PARTITIONS = 50_000


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of Parquet on ``total_cores``
    cores. Parquet expands several times when decoded, so the shuffle is sized on four
    times the compressed input, with at least two partitions per core."""
    shuffle_bytes = 4 * max(input_bytes, 1)
    partitions = max(2 * total_cores, min(MOST_PARTITIONS, math.ceil(shuffle_bytes / target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(min(256 * MB, max(16 * MB, input_bytes // max(total_cores, 1)))),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
