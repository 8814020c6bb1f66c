"""Convert a cohort study's very wide participant files into typed relational tables with Spark."""

from unbasket.session import build_session
from unbasket.study import Study

__all__ = ["Study", "build_session"]
