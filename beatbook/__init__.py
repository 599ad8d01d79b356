"""Beatbook builds and queries a dimensional mart of reported crime with PySpark."""

from beatbook.plans.mart import Mart, load_mart, load_mart_from_catalog, update_mart
from beatbook.plans.star import Star
from beatbook.runtime.session import build_session
from beatbook.sources.exports import Exports
from beatbook.storage.tables import Warehouse

__all__ = [
    "Exports",
    "Mart",
    "Star",
    "Warehouse",
    "build_session",
    "load_mart",
    "load_mart_from_catalog",
    "update_mart",
]
