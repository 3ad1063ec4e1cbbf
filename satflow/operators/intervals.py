"""Interval join: pairs of two tables with equal keys whose times lie close together.

Time is cut into cells as long as the whole interval.  Each left row falls into
one cell, each right row is copied into the cells in which its partners can
lie, two at most, and both sides meet on the keys and the cell.  A key that is
busy all day is thus spread over as many tasks as the day has cells, and no
pair is found twice, since a left row is never copied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satflow.operators.bars import window_seconds

# Gives a column of one side by its name, fields of structs included.
Side = Callable[[str], Column]


def micros(frame: DataFrame, column: str) -> Column:
    """Microseconds since 1970 of a time column, with or without a time zone."""
    if isinstance(frame.schema[column].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    return F.unix_micros(column)


def _side(prefix: str) -> Side:
    return lambda name: F.col(prefix + name)


def interval_join(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]],
                  before: str, after: str, shape: Callable[[Side, Side], Sequence[Column]],
                  times: tuple[str, str] = ("ts", "ts")) -> DataFrame:
    """One row per pair with equal keys and ``l.ts - before <= r.ts <= l.ts + after``.

    ``on`` pairs a left with a right column (fields of structs by their path),
    ``times`` names the time columns, and ``before`` and ``after`` are widths such as
    ``"5 minutes"``; both bounds belong to the interval.  ``shape(l, r)`` lists the
    columns of the result, with ``l("name")`` and ``r("name")`` for those of the
    two sides.  Every pair is returned, so repeated rows multiply; a null key or
    time has no partner.  The right side should be the one with less to copy.

    Both tables may be streams.  With a watermark on each, Spark drops what it
    holds of a side once no later row can be its partner.
    """
    back, ahead = window_seconds(before) * 1_000_000, window_seconds(after) * 1_000_000
    cell = F.lit(max(back + ahead, 1))

    def start(at: Column) -> Column:
        return at - F.pmod(at, cell)

    l_ts, r_ts = times
    l_at, r_at = micros(left, l_ts), micros(right, r_ts)
    a = left.filter(F.col(l_ts).isNotNull()).select(
        *[F.col(f"`{c}`").alias(f"_l_{c}") for c in left.columns], start(l_at).alias("_l_cell"))
    b = right.filter(F.col(r_ts).isNotNull()).select(
        *[F.col(f"`{c}`").alias(f"_r_{c}") for c in right.columns],
        F.explode(F.sequence(start(r_at - ahead), start(r_at + back), cell)).alias("_r_cell"))
    l, r = _side("_l_"), _side("_r_")
    meet = l("cell") == r("cell")
    for one, other in on:
        meet = meet & (l(one) == r(other))
    near = ((r(r_ts) >= l(l_ts) - F.expr(f"INTERVAL {before}"))
            & (r(r_ts) <= l(l_ts) + F.expr(f"INTERVAL {after}")))
    return a.join(b, meet & near, "inner").select(*shape(l, r))
