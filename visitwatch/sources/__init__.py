"""Input tables: declared schemas, loaders for Parquet/ORC/catalog/JDBC sources, validation."""

from visitwatch.sources.tables import (
    INPUT_TABLES,
    TableFolder,
    read_table,
    require_columns,
    validate_input_tables,
)

__all__ = ["INPUT_TABLES", "TableFolder", "read_table", "require_columns",
           ]
