"""A PySpark sales warehouse that turns raw e-commerce events into a tested star schema and reports."""

from starforge.plans.calendar import Period
from starforge.plans.models import Models
from starforge.session import build_session
from starforge.sources.raw import Sources
from starforge.warehouse.access import attach
from starforge.warehouse.build import build, check, refresh
from starforge.warehouse.store import Warehouse

__all__ = [
    "Models",
    "Period",
    "Sources",
    "Warehouse",
    "attach",
    "build",
    "build_session",
    "check",
    "refresh",
]
