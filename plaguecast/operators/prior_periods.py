"""Aggregates over strictly earlier periods of the same key, as range-framed windows.

A range join (same key, earlier period) would emit every pair of years of a lot.
Instead, yearly history rows and the probes are unioned and one window per key with
``rangeBetween`` frames aggregates them.  Periods are integers and need not be
consecutive: a frame ``(-1, -1)`` is the calendar period before, not the previous row.
History is aggregated to one row per (key, period) before this step, so a window
partition holds at most two rows per period of one key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = None

FrameAgg = tuple[Callable[[Column], Column], str, int | None, int]


def prior_period_aggregates(probes: DataFrame, history: DataFrame, *, key: str, period: str,
                            aggregates: dict[str, FrameAgg]) -> DataFrame:
    """For every distinct (key, period) probe, aggregate history rows in the given frames.

    ``aggregates`` maps an output name to ``(function, history_column, lo, hi)``: the
    function (e.g. ``F.sum``) is applied to the history column over rows with period in
    ``[p + lo, p + hi]``; ``lo=None`` means all earlier periods.  Probe rows carry NULL in
    history columns, so they never count.
    """
    hist_cols = sorted({spec[1] for spec in aggregates.values()})
    hist_types = {c: history.schema[c].dataType for c in hist_cols}
    probe_rows = probes.select(
        F.col(key), F.col(period), F.lit(1).alias("_probe"),
        *[F.lit(None).cast(hist_types[c]).alias(c) for c in hist_cols])
    # A history row without a period is earlier than no probe.
    hist_rows = (history.where(F.col(period).isNotNull())
                 .select(F.col(key), F.col(period), F.lit(0).alias("_probe"),
                         *[F.col(c) for c in hist_cols]))
    base = Window.partitionBy(key).orderBy(period)
    exprs = []
    for name, (fn, col, lo, hi) in aggregates.items():
        start = Window.unboundedPreceding if lo is UNBOUNDED else lo
        exprs.append(fn(F.col(col)).over(base.rangeBetween(start, hi)).alias(name))
    return (probe_rows.unionByName(hist_rows)
            .select(key, period, "_probe", *exprs)
            .where(F.col("_probe") == 1)
            .drop("_probe"))
