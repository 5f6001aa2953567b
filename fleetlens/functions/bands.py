"""Threshold bands: map a number to a label by the first bound it reaches.

The labels and bounds are the fleet's published classification rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band_at_least(value: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first ``(bound, label)`` with ``value >= bound``; ``default`` otherwise (NULL too)."""
    expr = None
    for bound, label in bands:
        cond = value >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def band_above(value: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """Label of the first ``(bound, label)`` with ``value > bound``; ``default`` otherwise (NULL too)."""
    expr = None
    for bound, label in bands:
        cond = value > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


# Fuel alert levels by |z| of current MPG against the driver's own history.
ALERT_LEVELS = ((2.5, "CRITICAL"), (2.0, "WARNING"), (1.5, "WATCH"), (1.0, "MONITOR"))
ALERT_NORMAL = "NORMAL"
ALERTING_LEVELS = ("CRITICAL", "WARNING", "WATCH", "MONITOR")

# 1-to-10 risk factor levels.
RISK_FACTOR_LEVELS = ((7.0, "HIGH RISK"), (5.0, "MEDIUM RISK"))
RISK_FACTOR_DEFAULT = "LOW RISK"
RISK_FACTOR_HIGH = 7.0

# 0-to-100 composite score categories.
COMPOSITE_LEVELS = ((70.0, "HIGH RISK"), (40.0, "MEDIUM RISK"))
COMPOSITE_DEFAULT = "LOW RISK"
COMPOSITE_HIGH = 70.0

# Model performance category by mean reported risky events (strictly above the bound).
MODEL_RISK_CATEGORIES = ((5.0, "High Risk"), (3.0, "Medium Risk"))
MODEL_RISK_DEFAULT = "Low Risk"

# Driver risk groups by reported risky events.
DRIVER_RISK_GROUPS = ((7.0, "High Risk (7+)"), (4.0, "Medium Risk (4-6)"))
DRIVER_RISK_GROUP_DEFAULT = "Low Risk (0-3)"
