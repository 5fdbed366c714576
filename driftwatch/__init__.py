"""Regression alerting for network benchmark series, on Spark."""

from driftwatch.settings import Settings
from driftwatch.workspace import Workspace

__all__ = ["Settings", "Workspace"]
