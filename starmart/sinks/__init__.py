"""Writers of the warehouse: catalog tables, report refresh, fact layout, database export."""

from .layout import write_fact_by_period
from .store import WarehouseStore, export_tables_jdbc

__all__ = ["WarehouseStore", "export_tables_jdbc", "write_fact_by_period"]
