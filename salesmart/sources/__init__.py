"""Table specs, Parquet access, CSV extract loading and sinks."""

from salesmart.sources.specs import ALL_SPECS, SPECS, TableSpec
from salesmart.sources.tables import Marketplace, read_table, table_path

__all__ = ["ALL_SPECS", "SPECS", "TableSpec", "Marketplace", "read_table", "table_path"]
