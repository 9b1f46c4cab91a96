"""Marker colours and hover labels for the dashboard map."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker colours and hover text in the format the dashboard expects.
FLAGGED_COLOR = "rgb(222,0,0)"
NORMAL_COLOR = "rgb(0,222,0)"
HOVER_LABEL = (
    "sensor_id: %s  <br>stdDev: %s <br>rolAvg: %s <br>num_anomaly: %s <br>anomaly: %s"
)


def status_color() -> Column:
    """Return red for a window row whose ``anomaly`` is true, otherwise green."""
    return F.when(F.col("anomaly"), FLAGGED_COLOR).otherwise(NORMAL_COLOR)


def hover_label() -> Column:
    """Build the hover text for a window row, rendering missing values as ``nan``."""
    fields = [
        F.col("id").cast("string"),
        _format_number(F.col("std_temp")),
        _format_number(F.col("rol_avg_read")),
        F.col("num_anomaly").cast("string"),
        F.when(F.col("anomaly"), "True").when(~F.col("anomaly"), "False"),
    ]
    return F.format_string(
        HOVER_LABEL, *[F.coalesce(field, F.lit("nan")) for field in fields]
    )


def _format_number(value: Column) -> Column:
    """Format a number with one to three decimal places and no scientific notation; return null for NaN."""
    return (
        F.when(value == math.inf, "inf")
        .when(value == -math.inf, "-inf")
        .when(~F.isnan(value), F.call_function("format_number", value, F.lit("0.0##")))
    )
