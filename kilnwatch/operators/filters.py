"""Exponential smoothing of the raw signal."""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnwatch.operators.batches import GroupBatch, StepResult, map_groups
from kilnwatch.operators.cleaning import filter_valid_readings
from kilnwatch.operators.groups import split_groups_by_size


def apply_low_high_pass(readings: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Decompose each reading into a ``low_pass`` component and a ``high_pass`` residual.

    The low-pass component is an exponential moving average with factor ``smoothing``, initialised to the sensor's
    first value. High-volume sensors are filtered in blocks, each warmed up on enough preceding readings that the
    weight of any older reading underflows a double.
    """
    if not 0 < smoothing < 1:
        raise ValueError(f"smoothing must lie between 0 and 1, not {smoothing}")
    decay = 1 - smoothing
    lookback_rows = math.ceil(math.log(sys.float_info.min) / math.log(decay))

    def smooth_batch(batch: GroupBatch) -> StepResult:
        """Evaluate the recurrence as a prefix scan, doubling the lag at each step."""
        low_pass = np.where(batch.pos == 0, 1, smoothing) * batch["val"]
        lag = 1
        while lag < min(lookback_rows, batch.sizes.max()):
            low_pass[lag:] += (
                np.where(batch.pos[lag:] >= lag, low_pass[:-lag], 0) * decay**lag
            )
            lag *= 2
        return batch.index, {"low_pass": low_pass}

    def smooth_groups(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        columns = list(dict.fromkeys(["seq", "val", *keys, *order]))
        return map_groups(
            df.select(*columns),
            keys,
            order,
            smooth_batch,
            columns,
            {"low_pass": "double"},
            series.tasks,
        )

    series = split_groups_by_size(filter_valid_readings(readings), ["id"]).ordered_by(
        "event_ts", "seq"
    )
    smoothed = series.map_locally(smooth_groups, before=lookback_rows, after=0)
    high_pass = (F.col("val") - F.col("low_pass")).alias("high_pass")
    return smoothed.map(
        lambda df: df.select("seq", "id", "val", "low_pass", high_pass)
    ).rows()
