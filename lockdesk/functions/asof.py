"""Skew-safe "latest row as of each period" building block.

Reading the state of a key on many dates (or 15-minute prints) is the core access pattern of
the desk: lock status history, TBA marks, facility terms.  A window over the raw rows would put
every row of a hot key (one house test lock carries about a tenth of the status history) into a
single task.  Instead rows are first reduced with ``max(struct(...))`` per key and period, an
aggregate Spark combines map-side, so at most one row per key and period reaches the shuffle.
Only that reduced set is windowed (per key it has at most one row per period), and each state
is then valid from its period until the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Periods:
    """A contiguous run of periods: calendar days or fixed-minute prints.

    With ``times`` only these, which are some of the periods in ascending order, are looked at.
    """

    def __init__(self, start, end, minutes: int | None = None, times: list | None = None):
        self.start, self.end, self.minutes, self.times = start, end, minutes, times

    @property
    def is_daily(self) -> bool:
        return self.minutes is None

    def lit(self, v) -> Column:
        return F.lit(v).cast("date" if self.is_daily else "timestamp")

    def prev(self, c: Column) -> Column:
        if self.is_daily:
            return F.date_sub(c, 1)
        return c - F.expr(f"INTERVAL {self.minutes} MINUTES")

    def sequence(self, lo: Column, hi: Column) -> Column:
        if self.times:
            return F.filter(F.array(*map(self.lit, self.times)), lambda t: t.between(lo, hi))
        if self.is_daily:
            return F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
        return F.sequence(lo, hi, F.expr(f"INTERVAL {self.minutes} MINUTES"))

    def values(self) -> list:
        if self.times:
            return list(self.times)
        out, v = [], self.start
        step = dt.timedelta(days=1) if self.is_daily else dt.timedelta(minutes=self.minutes)
        while v <= self.end:
            out.append(v)
            v = v + step
        return out

    def frame(self, spark, name: str) -> DataFrame:
        """The periods as a one-column DataFrame (small, built on the driver from two bounds)."""
        typ = "date" if self.is_daily else "timestamp"
        return spark.createDataFrame([(v,) for v in self.values()], f"{name} {typ}")


def state_intervals(df: DataFrame, keys: list[str], period: Column, best: Column,
                    periods: Periods) -> DataFrame:
    """Per key, the best row of each period as a validity interval.

    ``period`` maps a row to the first period in which it is visible (e.g. the date of its
    timestamp).  Rows visible only after ``periods.end`` are dropped; rows visible before
    ``periods.start`` are folded into the first period.  ``best`` is a struct whose field order
    is the ranking (latest first field wins).  Returns ``keys, _from, _to, _first, _best`` where
    the state ``_best`` holds for every period in ``[_from, _to]`` and ``_first`` is the key's
    earliest ``_from``.
    """
    start, end = periods.lit(periods.start), periods.lit(periods.end)
    reduced = (df.where(period <= end)
                 .groupBy(*[F.col(k) for k in keys], F.greatest(period, start).alias("_from"))
                 .agg(F.max(best).alias("_best")))
    w = Window.partitionBy(*keys).orderBy("_from")
    wk = Window.partitionBy(*keys)
    return (reduced
            .withColumn("_to", F.coalesce(periods.prev(F.lead("_from").over(w)), end))
            .withColumn("_first", F.min("_from").over(wk)))


def explode_interval(df: DataFrame, lo: Column, hi: Column, periods: Periods, name: str) -> DataFrame:
    """One row per period in ``[lo, hi]`` (none when lo > hi)."""
    return (df.where(lo <= hi)
              .withColumn(name, F.explode(periods.sequence(lo, hi))))


def latest_on_periods(df: DataFrame, keys: list[str], period: Column, best: Column,
                      periods: Periods, name: str = "as_of_date") -> DataFrame:
    """``keys, name, _best``: the best visible row of each key on every period from its first."""
    iv = state_intervals(df, keys, period, best, periods)
    return explode_interval(iv, F.col("_from"), F.col("_to"), periods, name).select(*keys, name, "_best")
