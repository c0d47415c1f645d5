"""Alert rules as column predicates.

Each sensor type that can alert has one rule, all comparisons strict:

* ``gas``: a ceiling, alert when ``value > threshold``;
* ``battery``: a floor, alert when ``value < threshold``;
* ``temp`` and ``humidity``: a band, alert when ``value < minThreshold`` or
  ``value > maxThreshold``; the band needs both bounds.

Types are matched exactly (``Gas`` and ``temp `` never alert). Any other type,
``water`` included, never alerts. The rules are plain Catalyst expressions,
so they compile into the join's generated code and no Python runs per row.

Two policies decide what a missing number means:

* ``skip`` (default): a null or NaN value or needed bound never alerts.
* ``zero``: a null value or bound counts as 0.0 inside the decision (the
  legacy policy of earlier alert deployments); NaN still never alerts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Rule kind per exact sensor type.
RULE_OF_TYPE = {
    "gas": "ceiling",
    "battery": "floor",
    "temp": "band",
    "humidity": "band",
    "water": "window",
}

#: Sensor types that a threshold rule can judge.
THRESHOLD_TYPES = ("gas", "battery", "temp", "humidity")

POLICIES = ("skip", "zero")


def _operand(col: str | Column, policy: str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    if policy == "zero":
        c = F.coalesce(c, F.lit(0.0))
    # NaN never alerts: Spark orders NaN above every number, so turn it into null.
    return F.nanvl(c, F.lit(None).cast("double"))


def threshold_rule(policy: str = "skip", type_col: str = "type", value: str = "value",
                   threshold: str = "threshold", min_threshold: str = "minThreshold",
                   max_threshold: str = "maxThreshold") -> Column:
    """Boolean column: does this reading-and-settings row break its rule?"""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    v = _operand(value, policy)
    th = _operand(threshold, policy)
    lo = _operand(min_threshold, policy)
    hi = _operand(max_threshold, policy)
    t = F.col(type_col)
    band = lo.isNotNull() & hi.isNotNull() & ((v < lo) | (v > hi))
    rule = (F.when(t == "gas", v > th)
            .when(t == "battery", v < th)
            .when(t.isin("temp", "humidity"), band)
            .otherwise(F.lit(False)))
    return F.coalesce(rule, F.lit(False))


def rule_name(type_col: str | Column = "type") -> Column:
    """Rule kind for an exact type text: ceiling, floor, band, window or none."""
    t = F.col(type_col) if isinstance(type_col, str) else type_col
    expr = F.lit("none")
    for type_text, kind in reversed(list(RULE_OF_TYPE.items())):
        expr = F.when(t == type_text, F.lit(kind)).otherwise(expr)
    return expr
