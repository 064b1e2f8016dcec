"""Manage databases, tables and views in the Spark catalog, and publish changes to them."""

from tablewright.warehouse.database import Database
from tablewright.warehouse.layout import Index, Layout, Partitioning
from tablewright.warehouse.relation import Notes, Relation
from tablewright.warehouse.writer import Transform, Writer

__all__ = [
    "Database",
    "Index",
    "Layout",
    "Notes",
    "Partitioning",
    "Relation",
    "Transform",
    "Writer",
]
