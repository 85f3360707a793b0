"""Sources and sinks: raw Parquet reads, catalog publishing, object storage and JDBC."""

from retailstar.sources.catalog import publish_table, publish_view, register_table
from retailstar.sources.raw import SourceError, read_source, read_sources
from retailstar.sources.workspace import ensure_checkpoint_dir, shared_dir, warehouse_dir

__all__ = [
    "SourceError",
    "ensure_checkpoint_dir",
    "publish_table",
    "publish_view",
    "read_source",
    "read_sources",
    "register_table",
    "shared_dir",
    "warehouse_dir",
]
