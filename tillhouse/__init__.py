"""A retail data warehouse on Spark: ingestion, conforming, quality checks and analytics."""

from tillhouse.load import Load
from tillhouse.session import build_session
from tillhouse.warehouse import Warehouse

__all__ = ["Load", "Warehouse", "build_session"]
