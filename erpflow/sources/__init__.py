"""Reading the ERP tables and writing result tables."""

from erpflow.sources.tables import MATDOC_KEYS, SCHEMAS, Tables, read_table, stream_table, table_path
from erpflow.sources.warehouse import Warehouse, checkpoint_dir, path_exists

__all__ = [
    "MATDOC_KEYS",
    "SCHEMAS",
    "Tables",
    "Warehouse",
    "checkpoint_dir",
    "path_exists",
    "read_table",
    "stream_table",
    "table_path",
]
