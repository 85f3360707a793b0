"""Reading the raw sources from S3-compatible object storage.

Endpoint, region and keys are passed as ``fs.s3a.*`` options of each read, so they
reach only that read's Hadoop file system and never the session configuration, the
output rows, the logs or any error message. Without explicit keys the cluster's own
S3A configuration applies. The ``hadoop-aws`` connector must be on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class ObjectStore:
    endpoint: str | None = None
    region: str | None = None
    access_key: str | None = None
    secret_key: str | None = None
    path_style: bool = True

    def options(self) -> dict[str, str]:
        opts = {}
        if self.endpoint:
            opts["fs.s3a.endpoint"] = self.endpoint
        if self.region:
            opts["fs.s3a.endpoint.region"] = self.region
        if self.access_key:
            opts["fs.s3a.access.key"] = self.access_key
        if self.secret_key:
            opts["fs.s3a.secret.key"] = self.secret_key
        if self.endpoint:
            opts["fs.s3a.path.style.access"] = "true" if self.path_style else "false"
        return opts

    def secrets(self) -> tuple[str, ...]:
        return tuple(s for s in (self.access_key, self.secret_key) if s)

    def __repr__(self) -> str:
        return f"ObjectStore(endpoint={self.endpoint!r}, region={self.region!r}, keys=***)"


def extract_from_object_store(spark: SparkSession, bucket: str, store: ObjectStore | None = None) -> DataFrame:
    """The extract-load of :func:`retailstar.refresh.extract_load`, reading the four
    sources under ``bucket`` (for example ``s3a://raw-data``) with ``store``'s endpoint,
    region and keys. Returns ``table_name, rows_read, rows_stored``."""
    from retailstar.refresh import extract_load

    store = store or ObjectStore()
    return extract_load(spark, bucket, options=store.options(), secrets=store.secrets())
