"""Reading the log tables, raw feeds and daily CSV files; writing snapshots and datasets."""

from daytally.sources.tables import TABLE_COLUMNS, read_table

__all__ = ["TABLE_COLUMNS", "read_table"]
