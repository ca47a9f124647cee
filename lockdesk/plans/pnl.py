"""Jobs over the P&L bridge, the hedge P&L and the monthly metric views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import OPEN_STATUSES
from ..functions.timeutil import as_date, date_range
from ..operators import attribution as attr
from ..operators import book, challenger, macro, position, pullthrough
from ..settings import DEFAULTS
from .common import AS_OF, feeds, grid_at, run_snapshots, spine
from ..sources.store import materialize
from ..sources.tables import Feeds

ATTR_DAYS = 10
BACKFILL_START = dt.date(2026, 8, 1)
# Backfill grids are refitted every Monday from this date.
GRID_START = dt.date(2026, 6, 1)


def transitions_from(f: Feeds, snaps: DataFrame) -> DataFrame:
    return attr.lock_transitions(snaps, f.funded_loans)


def bridge_from(f: Feeds, snaps: DataFrame) -> DataFrame:
    return attr.lock_bridge(transitions_from(f, snaps))


def daily_attribution_from(f: Feeds, snaps: DataFrame, periods: Periods) -> DataFrame:
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, periods)
    rollup = position.position_rollup(position.position_by_coupon(snaps, lots))
    hedge = attr.hedge_pnl_daily(rollup, attr.pairoff_pnl(f.hedge_trades))
    return attr.attribution_daily(bridge_from(f, snaps), hedge)


def lock_transitions(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Each lock's move between consecutive snapshot dates, in one of seven classes."""
    f = feeds(spark, base)
    return transitions_from(f, run_snapshots(f, as_of, restate_days))


def lock_bridge(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Per-lock daily change in econ split into seven components and a residual."""
    f = feeds(spark, base)
    return bridge_from(f, run_snapshots(f, as_of, restate_days))


def pairoff_pnl(spark: SparkSession, base: str) -> DataFrame:
    """Realized hedge cash per pair-off date."""
    return attr.pairoff_pnl(feeds(spark, base).hedge_trades)


def hedge_pnl_daily(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Change in hedge MTM plus pair-off cash per position date."""
    f = feeds(spark, base)
    sp = spine(as_of, restate_days)
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    rollup = position.position_rollup(position.position_by_coupon(run_snapshots(f, as_of, restate_days), lots))
    return attr.hedge_pnl_daily(rollup, attr.pairoff_pnl(f.hedge_trades))


def attribution_daily(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Daily waterfall with hedge P&L, net desk P&L and hedge offset."""
    f = feeds(spark, base)
    return daily_attribution_from(f, run_snapshots(f, as_of, restate_days), spine(as_of, restate_days))


def attribution_by_channel(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Daily waterfall per channel."""
    f = feeds(spark, base)
    return attr.attribution_by_channel(bridge_from(f, run_snapshots(f, as_of, restate_days)))


def attribution_window(spark: SparkSession, base: str, as_of=AS_OF, days: int = ATTR_DAYS) -> DataFrame:
    """Trailing waterfall with the residual's share of each day's change."""
    from ..operators.reports import attribution_window as aw
    f = feeds(spark, base)
    return aw(daily_attribution_from(f, run_snapshots(f, as_of), spine(as_of)), as_of, days)


def hedge_offset_window(spark: SparkSession, base: str, as_of=AS_OF, days: int = ATTR_DAYS) -> DataFrame:
    """Offset of the hedge mark change alone over a trailing window."""
    from ..operators.reports import hedge_offset_window as how
    f = feeds(spark, base)
    sp, snaps = spine(as_of), run_snapshots(f, as_of)
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    rollup = position.position_rollup(position.position_by_coupon(snaps, lots))
    return how(daily_attribution_from(f, snaps, sp), rollup, as_of, days)


def backfill_grid_dates(start=GRID_START, end=None) -> list[dt.date]:
    """Mondays from ``start`` through ``end``."""
    end = as_date(end) if end else AS_OF
    return [d for d in date_range(start, end) if d.weekday() == 0]


def grids_in_force(f: Feeds, dates: list[dt.date], grid_dates: list[dt.date]) -> tuple[DataFrame, DataFrame]:
    """Union of the grids fitted at ``grid_dates`` and the grid date in force for each date."""
    grids = materialize(pullthrough.fit_grids(f.rate_locks, f.lock_status_history, f.funded_loans, grid_dates))
    pick = []
    for d in dates:
        usable = [g for g in grid_dates if g <= d]
        pick.append((d, max(usable) if usable else None))
    spark = f.spark
    mapping = spark.createDataFrame(pick, "as_of_date date, grid_as_of_date date")
    return grids, F.broadcast(mapping)


def backfill_snapshots(f: Feeds, start=BACKFILL_START, end=AS_OF, grid_dates=None) -> DataFrame:
    """Snapshots of every date in [start, end], each scored with the newest grid not after it."""
    grid_dates = backfill_grid_dates(GRID_START, end) if grid_dates is None else grid_dates
    dates = date_range(start, end)
    grids, mapping = grids_in_force(f, dates, grid_dates)
    return book.lock_risk_on_periods(f.rate_locks, f.lock_status_history, f.tba_marks, grids,
                                     Periods(as_date(start), as_date(end)), grid_for_date=mapping)


def _monthly_inputs(spark, base, start, end):
    f = feeds(spark, base)
    sp = Periods(as_date(start), as_date(end))
    snaps = backfill_snapshots(f, start, end).persist()
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    rollup = position.position_rollup(position.position_by_coupon(snaps, lots))
    hedge = attr.hedge_pnl_daily(rollup, attr.pairoff_pnl(f.hedge_trades))
    return f, snaps, rollup, hedge


def metrics_daily_attribution(spark: SparkSession, base: str, start=BACKFILL_START, end=AS_OF) -> DataFrame:
    """Monthly attribution: opening and closing econ, summed flows, recomputed offset ratio."""
    from ..operators.metrics import monthly_attribution
    f, snaps, rollup, hedge = _monthly_inputs(spark, base, start, end)
    return monthly_attribution(attr.attribution_daily(bridge_from(f, snaps), hedge))


def semi_additive_rollup(spark: SparkSession, base: str, start=BACKFILL_START, end=AS_OF) -> DataFrame:
    """Monthly position: balances from each month's last date, flows summed, ratios recomputed."""
    from ..operators.metrics import semi_additive_rollup as sar
    f, snaps, rollup, hedge = _monthly_inputs(spark, base, start, end)
    return sar(rollup, hedge)


def metrics_daily_position(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Daily position metrics with coverage ratios in percent."""
    from ..operators.metrics import metrics_daily_position as mdp
    f = feeds(spark, base)
    sp = spine(as_of, restate_days)
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    return mdp(position.position_rollup(position.position_by_coupon(run_snapshots(f, as_of, restate_days), lots)))


def attribution_with_macro(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Daily attribution with that day's macro rates."""
    f = feeds(spark, base)
    a = daily_attribution_from(f, run_snapshots(f, as_of, restate_days), spine(as_of, restate_days))
    desk = macro.macro_desk_daily(macro.macro_daily(macro.latest_prints(f.macro_observations)))
    return macro.with_macro(a.select("as_of_date", "d_econ", "pnl_market", "hedge_pnl_usd", "net_desk_pnl_usd"), desk)


# Hedge policies by the date that they came into force: coverage band and limit of the net DV01 share.
POLICIES = [(dt.date(2026, 1, 1), 0.70, 1.20, 0.05), (dt.date(2026, 8, 17), 0.80, 1.10, 0.04)]


def hedge_policy_history(spark: SparkSession, base: str, start=BACKFILL_START, end=AS_OF, policies: list | None = None) -> DataFrame:
    """Each day's hedge position judged by the policy in force, with the days in breach."""
    _, _, rollup, _ = _monthly_inputs(spark, base, start, end)
    table = spark.createDataFrame(policies or POLICIES, "policy_as_of date, coverage_low double, coverage_high double, net_dv01_limit double")
    return position.hedge_policy_history(rollup, table)


FORECAST_DATES = [dt.date(2026, 6, 1) + dt.timedelta(days=7 * i) for i in range(9)]


def forecast_books(f: Feeds, dates: list[dt.date]) -> DataFrame:
    """Risk rows of the forecast dates, each scored with the grid fitted on its own date."""
    grids, own = grids_in_force(f, dates, dates)
    return book.lock_risk_on_periods(f.rate_locks, f.lock_status_history, f.tba_marks, grids, Periods(min(dates), max(dates)),
                                     grid_for_date=own).where(F.col("as_of_date").isin(*dates))


def funding_forecast_backtest(spark: SparkSession, base: str, dates: list | None = None, as_of=AS_OF) -> DataFrame:
    """Past forecasts of what the open book would fund, each on its own grid, against what it did fund."""
    f = feeds(spark, base)
    outcomes = pullthrough.lock_outcomes(f.rate_locks, f.lock_status_history, f.funded_loans, as_of)
    return pullthrough.funding_forecast_backtest(forecast_books(f, dates or FORECAST_DATES), outcomes)


def pt_challenger(spark: SparkSession, base: str, dates: list | None = None, as_of=AS_OF) -> DataFrame:
    """Each open lock's chance to fund as learned from past locks, beside the grid's and what happened."""
    f, dates = feeds(spark, base), dates or FORECAST_DATES
    books = forecast_books(f, dates).where(F.col("status").isin(*OPEN_STATUSES)).withColumnRenamed("as_of_date", "forecast_date")
    books = materialize(challenger.described(books, "forecast_date").select("forecast_date", "lock_id", "pt", *challenger.TRAITS))
    record = challenger.track_record(f.rate_locks, f.lock_status_history, f.funded_loans, dates)
    outcomes = pullthrough.lock_outcomes(f.rate_locks, f.lock_status_history, f.funded_loans, as_of)
    funded = F.when(F.col("outcome") == "funded", 1).when(F.col("outcome") == "fallout", 0)
    return challenger.chances(record, books).join(outcomes, "lock_id", "left").select(
        "forecast_date", "lock_id", F.col("pt").alias("pt_grid"), "pt_model", funded.alias("funded_ind"))
