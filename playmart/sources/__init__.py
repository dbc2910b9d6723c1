"""Scans and sinks: input tables, the warehouse, staged text, JDBC and views."""

from playmart.sources.jdbc import read_jdbc, write_jdbc
from playmart.sources.tables import read_table, resolve_day
from playmart.sources.text import read_staged_text, write_delimited_text
from playmart.sources.views import publish_view
from playmart.sources.warehouse import Warehouse

__all__ = [
    "Warehouse", "publish_view", "read_jdbc", "read_staged_text", "read_table",
    "resolve_day", "write_delimited_text", "write_jdbc",
]
