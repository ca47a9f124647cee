"""Jobs over the lock book, the pull-through model and the desk position."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..functions.asof import Periods
from ..operators import book, lifecycle, position, pullthrough, rollforward, scenario
from ..settings import DEFAULTS
from .common import AS_OF, feeds, grid_at, run_position_by_coupon, run_snapshots, spine

# Months of the roll-forward.
CLOSE_FROM, CLOSE_TO = dt.date(2025, 8, 1), dt.date(2026, 8, 1)


def lock_asof(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """State of every lock as of a date, with header fallbacks and terminal/funded/fallout flags."""
    f = feeds(spark, base)
    return book.lock_asof(f.rate_locks, f.lock_status_history, as_of)


def lock_risk(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Open and funded-unsold locks on a date with PT, ITM bucket, TBA mark and risk measures."""
    f = feeds(spark, base)
    return book.lock_risk(f.rate_locks, f.lock_status_history, f.tba_marks, grid_at(f, as_of), as_of)


def lock_snapshots(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Lock risk rows for every date of the restatement spine, scored with the run's grid."""
    return run_snapshots(feeds(spark, base), as_of, restate_days).select(*book.RISK_COLUMNS)


def pt_resolved_locks(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Training rows of the pull-through model."""
    f = feeds(spark, base)
    return pullthrough.pt_resolved_locks(f.rate_locks, f.lock_status_history, f.funded_loans,
                                         as_of).select(*pullthrough.RESOLVED_COLUMNS)


def _resolved(spark, base, as_of):
    f = feeds(spark, base)
    return pullthrough.pt_resolved_locks(f.rate_locks, f.lock_status_history, f.funded_loans, as_of)


def pt_cells(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Pull-through counts and rates at five nested levels."""
    return pullthrough.pt_cells(_resolved(spark, base, as_of))


def pt_shrink(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Leaf rates shrunk toward their nearest ancestor and clipped."""
    return pullthrough.pt_shrink(pullthrough.pt_cells(_resolved(spark, base, as_of)))


def pt_beta(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Per-channel slope of the funded outcome on price move."""
    return pullthrough.pt_beta(_resolved(spark, base, as_of), as_of)


def pt_grid(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """The dated pull-through grid."""
    return grid_at(feeds(spark, base), as_of)


def pt_score(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Each open or funded lock scored with the grid fitted at the date."""
    f = feeds(spark, base)
    st = book.with_price_move(book.lock_states(f.rate_locks, f.lock_status_history, Periods(as_of, as_of),
                                               open_only=True))
    return pullthrough.pt_score(st.withColumnRenamed("itm_bucket", "rate_itm_bucket"), grid_at(f, as_of))


def classify_tape(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Tape classes with the pull-through each carries."""
    f = feeds(spark, base)
    return book.classify_tape(f.rate_locks, grid_at(f, as_of))


def daily_position(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Desk position per spine date."""
    return position.daily_position(run_snapshots(feeds(spark, base), as_of, restate_days))


def hedge_lots(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Open hedge lots per spine date with mark, MTM and DV01."""
    f = feeds(spark, base)
    return position.hedge_lots(f.hedge_trades, f.tba_marks, spine(as_of, restate_days))


def position_by_coupon(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Pipeline beside hedge per date and coupon."""
    return run_position_by_coupon(feeds(spark, base), as_of, restate_days)


def position_rollup(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Daily position over coupons with recomputed ratios."""
    return position.position_rollup(run_position_by_coupon(feeds(spark, base), as_of, restate_days))


def coverage_by_grain(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Coverage per date and coupon family, as ratios of sums."""
    return position.coverage_by_grain(run_position_by_coupon(feeds(spark, base), as_of, restate_days))


def policy_breaches(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """PT coverage band and net DV01 limit tests per date."""
    return position.policy_breaches(position_rollup(spark, base, as_of, restate_days))


def target_hedge(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Hedge short each coupon needs for coverage 1."""
    snaps = run_snapshots(feeds(spark, base), as_of, restate_days)
    return position.target_hedge(position.pipeline_by_coupon(snaps))


# Desk scenario: UMBS 30-year coupons up a quarter point, Ginnie 30-year down a quarter.
SCENARIO_BUMPS = {"UMBS_30": 0.25, "G2_30": -0.25}


def reprice_book(spark: SparkSession, base: str, as_of=AS_OF, bumps: dict | None = None) -> DataFrame:
    """The open book revalued under a price bump per coupon."""
    f = feeds(spark, base)
    risk = book.lock_risk_on_periods(f.rate_locks, f.lock_status_history, f.tba_marks, grid_at(f, as_of),
                                     Periods(as_of, as_of))
    return position.reprice_book(risk, SCENARIO_BUMPS if bumps is None else bumps)


# Parallel moves of the yield curve, in basis points.
SHOCKS = [-50, -25, -10, 0, 10, 25, 50]


def rate_shock_ladder(spark: SparkSession, base: str, as_of=AS_OF, shocks: list[int] | None = None) -> DataFrame:
    """Value of book and hedge under parallel yield shocks, with pull-through that reacts to price."""
    f, at = feeds(spark, base), Periods(as_of, as_of)
    grid = grid_at(f, as_of)
    risk = book.lock_risk_on_periods(f.rate_locks, f.lock_status_history, f.tba_marks, grid, at)
    return scenario.rate_shock_ladder(risk, position.hedge_lots(f.hedge_trades, f.tba_marks, at), grid,
                                      scenario.market_durations(f.rate_locks, f.tba_marks, as_of), shocks or SHOCKS)


def loan_lifecycle_breaks(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Records of the lock, funding, warehouse and sale feeds that don't fit together."""
    f = feeds(spark, base)
    return lifecycle.loan_lifecycle_breaks(f.rate_locks, f.lock_status_history, f.funded_loans, f.warehouse_draws, f.loan_sales, as_of)


def monthly_rollforward(spark: SparkSession, base: str, first_month=CLOSE_FROM, last_month=CLOSE_TO) -> DataFrame:
    """Month-end close: open and held-for-sale locks from opening to closing balance per channel."""
    f = feeds(spark, base)
    return rollforward.monthly_rollforward(f.rate_locks, f.lock_status_history, first_month, last_month)


def funding_curve(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """How many days after lock do locks fund or fall out, per channel."""
    f = feeds(spark, base)
    return rollforward.funding_curve(rollforward.lock_durations(f.rate_locks, f.lock_status_history, f.funded_loans, as_of))
