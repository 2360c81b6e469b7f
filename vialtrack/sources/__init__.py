"""Readers for inventory snapshots, request files and key lists."""

from vialtrack.sources.tables import Inventory, SchemaMismatch, load_inventory, read_table

__all__ = ["Inventory", "SchemaMismatch", "load_inventory", "read_table"]
