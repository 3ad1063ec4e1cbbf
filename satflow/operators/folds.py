"""A caller's own ordered fold per window, in parts that are combined afterwards.

The records of a window are folded in order, but never all in one place: time
slices of the window, and stretches of a slice with many records, are folded by
themselves, and their states are then combined in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satflow.operators.bars import window_seconds
from satflow.operators.intervals import micros

# Records that are folded in one row.
STRETCH = 4096


def ordered_fold(records: DataFrame, keys: Sequence[str], width: str, order: Sequence[str],
                 start: Column, step: Callable[[Column, Column], Column],
                 combine: Callable[[Column, Column], Column], slices: int = 16,
                 stretch: int = STRETCH) -> DataFrame:
    """One row per keys and window: ``window_start`` and the fields of the final state.

    Windows of ``width`` are aligned to 1970 and half-open; the first column of
    ``order`` is the record time, and records without one belong to no window.
    ``start`` is the state before any record, a struct.  ``step(state, record)`` takes
    one more record, with the columns of ``records`` as its fields.
    ``combine(earlier, later)`` joins the states of two neighbouring stretches;
    ``start`` on either side must change nothing.  Records that ``order`` leaves tied
    are ordered by their other columns, so the result does not depend on how they
    are stored.
    """
    length = window_seconds(width) * 1_000_000
    part = -(-length // slices)
    at = micros(records, order[0])
    inside = F.pmod(at, F.lit(length))
    rest = [c for c in records.columns if c not in order]
    cut = records.filter(F.col(order[0]).isNotNull()).select(
        *keys, (at - inside).alias("_window"), F.floor(inside / part).alias("_slice"),
        F.struct(*order, *rest).alias("_record"))
    nth = F.row_number().over(Window.partitionBy(*keys, "_window", "_slice").orderBy("_record"))
    folded = (cut.withColumn("_stretch", F.floor((nth - 1) / stretch))
              .groupBy(*keys, "_window", "_slice", "_stretch")
              .agg(F.aggregate(F.sort_array(F.collect_list("_record")), start, step).alias("_state")))
    states = F.sort_array(F.collect_list(F.struct("_slice", "_stretch", "_state")))
    return (folded.groupBy(*keys, "_window")
            .agg(F.aggregate(states, start, lambda state, one: combine(state, one["_state"])).alias("_state"))
            .select(*keys, F.timestamp_micros("_window").alias("window_start"), "_state.*"))
