"""Table readers and writers: Parquet tables, CSV files and published snapshots."""

from switchboard.sources.tables import Tables, table_path

__all__ = ["Tables", "table_path"]
