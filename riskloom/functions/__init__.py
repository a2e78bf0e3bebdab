"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from riskloom.functions.expressions import (
    clip,
    risk_level,
    round_half_even,
    utc_day,
)

__all__ = ["clip", "risk_level", "round_half_even", "utc_day"]
