"""Bitmask encoding of the seconds in a minute, so joins need one row per minute instead of sixty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kilnwatch.functions.clock import MINUTE


def minute_key(ts_col: str) -> Column:
    """Build a join key in epoch microseconds with the seconds field zeroed and fractional seconds preserved.

    Two timestamps are equal if and only if both this key and their :func:`second_bit` match.
    """
    return F.unix_micros(ts_col) - _second_of_minute(ts_col) * 1_000_000


def second_bit(ts_col: str) -> Column:
    """Return a single-bit mask for the timestamp's second within its minute."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _second_of_minute(ts_col).cast("int")
    )


def has_bit(mask_col: str, bit: Column) -> Column:
    return F.col(mask_col).bitwiseAND(bit) != 0


def _second_of_minute(ts_col: str) -> Column:
    return F.pmod(F.unix_seconds(ts_col), MINUTE)
