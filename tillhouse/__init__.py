"""Tillhouse: a PySpark data warehouse and reporting library for e-commerce orders."""

from tillhouse.functions.parsing import ReadingRules
from tillhouse.session import create_session
from tillhouse.sources.database import Database
from tillhouse.sources.shop import ShopFolder
from tillhouse.warehouse.star import Star

__all__ = ["Database", "ReadingRules", "ShopFolder", "Star", "create_session"]
