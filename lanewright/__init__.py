"""Freight dispatch on Spark: score reps, assign waiting loads and report on both."""

from lanewright.policy import STANDARD, Policy
from lanewright.sources.store import Store
from lanewright.sources.tables import Tables

__all__ = ["STANDARD", "Policy", "Store", "Tables"]
