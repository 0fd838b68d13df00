"""Spark jobs for time series whose values get revised, such as electricity-grid readings."""

from gridseries.session import build_session
from gridseries.sources.inputs import Inputs
from gridseries.sources.warehouse import Warehouse

__all__ = ["Inputs", "Warehouse", "build_session"]
