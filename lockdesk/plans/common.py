"""Shared building blocks of the jobs: parameters, spines and the fitted grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.asof import Periods
from ..functions.timeutil import as_date
from ..operators import book, position, pullthrough
from ..settings import DEFAULTS, DeskSettings
from ..sources.store import materialize
from ..sources.tables import Feeds

# Business date of the delivered extract: the feeds were cut at 2026-09-12 06:00 UTC.
AS_OF = dt.date(2026, 9, 11)
# The morning sheet looks at the day before the business date.
MORNING_DAY = dt.date(2026, 9, 10)


def spine(as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> Periods:
    """Calendar days from as_of - restate_days to as_of inclusive."""
    a = as_date(as_of)
    return Periods(a - dt.timedelta(days=restate_days), a)


def last_run(day, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> dt.date:
    """The business date of the run that left ``day`` as it is stored: the last one to restate it, or the newest."""
    return min(as_date(as_of), as_date(day) + dt.timedelta(days=restate_days))


def grid_at(f: Feeds, as_of, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """The pull-through grid fitted at ``as_of``, stored, as it is small and scored against every snapshot."""
    return materialize(pullthrough.fit_grid(f.rate_locks, f.lock_status_history, f.funded_loans, as_of, settings))


def snapshots(f: Feeds, periods: Periods, grid: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    return book.lock_risk_on_periods(f.rate_locks, f.lock_status_history, f.tba_marks, grid, periods, settings)


def run_snapshots(f: Feeds, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days,
                  settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Lock risk rows for the restatement spine, all scored with the grid fitted at as_of."""
    return materialize(snapshots(f, spine(as_of, restate_days), grid_at(f, as_of, settings), settings))


def run_position_by_coupon(f: Feeds, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days,
                           settings: DeskSettings = DEFAULTS) -> DataFrame:
    sp = spine(as_of, restate_days)
    snaps = run_snapshots(f, as_of, restate_days, settings)
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    return position.position_by_coupon(snaps, lots)


def feeds(spark: SparkSession, base: str) -> Feeds:
    return Feeds(spark, base)
