"""A retail sales data warehouse and analytics library built on PySpark."""

from tillhouse.plans.daily_run import refresh, run_daily
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "refresh", "run_daily"]
