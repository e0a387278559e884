"""Planning-cube analytics on Spark: loading, hierarchies, business rules, audits and streaming."""

from cubeloom.cube import Cube
from cubeloom.session import build_session

__all__ = ["Cube", "build_session"]
