"""Reading, writing and extracting the raw data."""

from metaforge.sources.tables import RAW_SCHEMAS, RawTables, read_table, read_raw, write_table, checkpoint_root

__all__ = ["RAW_SCHEMAS", "RawTables", "read_table", "read_raw", "write_table", "checkpoint_root"]
