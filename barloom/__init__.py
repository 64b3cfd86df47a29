"""Barloom: extract, clean, enrich, warehouse and analyse stock-market bars on Apache Spark."""

from barloom.config import TransformConfig
from barloom.session import build_session

__all__ = ["TransformConfig", "build_session"]
