"""Readers for the source tables: Parquet with declared schemas, and headed CSV."""

from marketlens.sources.tables import (SCHEMAS, SchemaError, check_schema, encoded_feature_names,
                                       read_sources, read_table)

__all__ = ["SCHEMAS", "SchemaError", "check_schema", "encoded_feature_names",
           "read_sources", "read_table"]
