"""Declared schemas and typed reading of the raw feeds."""

from .tables import FunnelTables, InputSchemaError, read_table, tables_from_frames

__all__ = ["FunnelTables", "InputSchemaError", "read_table", "tables_from_frames"]
