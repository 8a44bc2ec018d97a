"""Rounding helpers for the published reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, rint, signum, when

_SPLITTER = float(2**27 + 1)


def round_exact(value: Column, places: int) -> Column:
    """Round half to even using the double's exact binary value, for up to 8 decimal places.

    For example, 1/16 gives 0.062, 1/80 (just above the midpoint) 0.013 and 3/80 (just below) 0.037. Spark's `round` and
    `bround` use the decimal representation and treat all three as ties. Scaling can itself produce a tie; in that case
    the multiplication's rounding error, recovered exactly with Dekker's split, determines the rounding direction.
    """
    scale = float(10**places)
    scaled = value * scale
    high = value * _SPLITTER - (value * _SPLITTER - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_tie = F.abs(scaled % 1) == 0.5
    return rint(when(is_tie, scaled + signum(error) / 4).otherwise(scaled)) / scale


def floor_div(value: Column, divisor: int) -> Column:
    """Perform integer floor division, exact over the full 64-bit range."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )
