"""Load, validate and monitor daily solar-inverter readings with PySpark."""

from sunsift.session import build_session
from sunsift.sources.store import Store

__all__ = ["Store", "build_session"]
