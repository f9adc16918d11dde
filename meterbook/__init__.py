"""Usage-based cloud billing on Apache Spark."""

from meterbook.session import build_session
from meterbook.sources.store import Store
from meterbook.sources.tables import Tables

__all__ = ["Store", "Tables", "build_session"]
