"""Evaluate fraud alerts on Spark: precision, incremental value, and which to convert into rules."""

from alertworth.session import build_session
from alertworth.settings import Gate, Settings, Timeframe, TrailingWindow
from alertworth.sources.tables import Tables

__all__ = ["Gate", "Settings", "Tables", "Timeframe", "TrailingWindow", "build_session"]
