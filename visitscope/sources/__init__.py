"""Input schemas, table readers and month-sharded loads."""

from visitscope.sources.schemas import TABLES
from visitscope.sources.tables import Tables, read_table, table_path

__all__ = ["TABLES", "Tables", "read_table", "table_path"]
