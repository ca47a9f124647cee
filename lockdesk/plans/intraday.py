"""Intraday jobs (batch form): prints, tape, watch grades, proposals and reconciliation.

The streaming jobs in ``lockdesk.streaming`` produce the same tables incrementally.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import OPEN_STATUSES
from ..functions.timeutil import as_date, as_ts
from ..operators import book, events, intraday, position, pullthrough, reports, sale
from ..settings import DEFAULTS
from ..sources.store import Store, materialize
from ..sources.tables import Feeds
from .common import AS_OF, MORNING_DAY, feeds, grid_at, last_run, run_position_by_coupon, run_snapshots

FIRST_PRINT = dt.time(13, 30)
LAST_PRINT = dt.time(20, 0)
HEADROOM_TIME = dt.datetime(2026, 9, 11, 16, 0, tzinfo=dt.timezone.utc)
# Stored verdicts of ``reconcile_intraday``, one per day.
RECONCILIATIONS = "intraday_reconciliation"
# Candidate hedge trades of the desk's what-if: (coupon, side, notional).
WHAT_IF_TRADES = [("UMBS_30_6.0", "SELL", 10_000_000.0), ("UMBS_30_6.5", "SELL", 5_000_000.0),
                  ("G2_30_6.0", "BUY", 2_000_000.0)]


def print_periods(day=AS_OF, first=FIRST_PRINT, last=LAST_PRINT, minutes: int = DEFAULTS.print_minutes) -> Periods:
    d = as_date(day)
    utc = dt.timezone.utc
    return Periods(dt.datetime.combine(d, first, utc), dt.datetime.combine(d, last, utc), minutes)


def books_at_prints(f: Feeds, prints: Periods, grid_day=None) -> DataFrame:
    """The open book per print, scored with the grid of the night before unless told otherwise."""
    grid_day = grid_day or as_date(prints.start) - dt.timedelta(days=1)
    return intraday.print_books(f.rate_locks, f.lock_status_history, grid_at(f, grid_day), prints)


def positions_at_prints(f: Feeds, prints: Periods, grid_day=None) -> DataFrame:
    """Pipeline and hedge per print; each lock is scored once for each of its states, not for each print."""
    grid = grid_at(f, grid_day or as_date(prints.start) - dt.timedelta(days=1))
    runs = intraday.print_books(f.rate_locks, f.lock_status_history, grid, prints, as_runs=True)
    hedge = intraday.hedge_at_prints(f.hedge_trades, f.tba_marks, prints)
    return intraday.with_hedge(intraday.pipeline_from_runs(runs, prints), hedge)


def position_prints(spark: SparkSession, base: str, day=AS_OF) -> DataFrame:
    """Pipeline and hedge per 15-minute print and coupon."""
    return positions_at_prints(feeds(spark, base), print_periods(day))


def print_vs_sod(spark: SparkSession, base: str, day=AS_OF) -> DataFrame:
    """Latest print per coupon against the previous day's position."""
    f = feeds(spark, base)
    return reports.print_vs_sod(positions_at_prints(f, print_periods(day)), run_position_by_coupon(f, last_run(as_date(day) - dt.timedelta(days=1))), day)


def start_of_day(day) -> dt.datetime:
    return dt.datetime.combine(as_date(day), dt.time(0, 0), dt.timezone.utc)


def made_or_received_since(since) -> Column:
    """Events whose print can fall in the day after ``since``; on the raw times, so it reaches the scan."""
    lo = as_ts(since) - dt.timedelta(minutes=DEFAULTS.print_minutes)
    hi = as_ts(since) + dt.timedelta(days=1)
    made, received = F.col("event_ts"), F.col("ingested_ts")
    return ((made > F.lit(lo)) | (received > F.lit(lo))) & (made.isNull() | (made <= F.lit(hi)))


def events_since(f: Feeds, since) -> DataFrame:
    """Events whose print can fall in the day after ``since``; repeated deliveries are dropped within the day only."""
    return f.lock_events.where(made_or_received_since(since))


def _printed_events(f: Feeds, since) -> DataFrame:
    return events.assign_prints(events.distinct_events(events_since(f, since)))


def leakage_run_rate(spark: SparkSession, base: str, day=AS_OF, budget_usd: float = 50_000.0) -> DataFrame:
    """Cumulative leakage per print against a pro-rated budget."""
    f = feeds(spark, base)
    enriched = events.enrich_lock_events(events_since(f, start_of_day(day)), f.rate_locks, f.tba_marks)
    return intraday.leakage_run_rate(events.assign_prints(enriched), day, budget_usd)


def live_pt_overlay(spark: SparkSession, base: str, day=AS_OF, min_n: int = 20) -> DataFrame:
    """Today's fund rate per cell against start-of-day PT; overlay only with enough resolutions."""
    f = feeds(spark, base)
    d = as_date(day)
    today = (F.col("event_ts") >= F.lit(start_of_day(d))) & (F.col("event_ts") < F.lit(start_of_day(d + dt.timedelta(days=1))))
    ev = events.distinct_events(f.lock_events.where(today)).where(F.col("event_type").isin("fund", "fallout"))
    hdr = book.lock_headers(f.rate_locks).select("lock_id", "channel", "purpose", "product")
    res = ev.select("event_id", "lock_id", "event_type").join(hdr, "lock_id", "left")
    # A run of one day: scored with the grid of the night before, as the desk had it at start of day.
    sod = run_snapshots(f, d - dt.timedelta(days=1), 0).where(F.col("status").isin(*OPEN_STATUSES))
    return intraday.live_pt_overlay(res, sod, min_n)


def warehouse_headroom(spark: SparkSession, base: str, at=HEADROOM_TIME, hours: int = 4) -> DataFrame:
    """Available line per facility against clear-to-close UPB due in the next hours."""
    f = feeds(spark, base)
    d = at.date()
    bal = sale.warehouse_balances(f.warehouse_draws, f.credit_line_terms, Periods(d, d))
    states = book.lock_states(f.rate_locks, f.lock_status_history, Periods(at, at, DEFAULTS.print_minutes),
                              open_only=True, name="at_ts")
    return intraday.warehouse_headroom(bal, intraday.due_to_close(states, at, hours))


def _day_position(spark, base, day):
    return run_position_by_coupon(feeds(spark, base), last_run(day)).where(F.col("as_of_date") == F.lit(as_date(day)))


def what_if_coverage(spark: SparkSession, base: str, day=MORNING_DAY, trades=None) -> DataFrame:
    """Coverage and net DV01 per coupon after candidate hedge trades."""
    f = feeds(spark, base)
    d = as_date(day)
    cands = spark.createDataFrame(WHAT_IF_TRADES if trades is None else trades,
                                  "coupon_bucket string, side string, notional double")
    dur = book.eod_marks_on_periods(f.tba_marks, Periods(d, d)).select(
        "coupon_bucket", F.col("tba_eff_duration").alias("duration"))
    return intraday.what_if_coverage(_day_position(spark, base, d), cands, dur)


def propose_rebalance(spark: SparkSession, base: str, day=MORNING_DAY, lot_size: float = 1_000_000.0,
                      max_ticket: float = 25_000_000.0) -> DataFrame:
    """Whole-lot sell or pair-off proposals per coupon, never auto-executed."""
    return intraday.propose_rebalance(_day_position(spark, base, day), lot_size, max_ticket)


def rate_sheet_exposure(spark: SparkSession, base: str, day=AS_OF, increment_pts: float = 0.125) -> DataFrame:
    """Margin at risk on ATM/OTM open locks per print once TBA rallies a full increment."""
    f = feeds(spark, base)
    pr = print_periods(day)
    d = as_date(day)
    sod = book.eod_marks_on_periods(f.tba_marks, Periods(d - dt.timedelta(days=1), d - dt.timedelta(days=1)))
    return intraday.rate_sheet_exposure(books_at_prints(f, pr), intraday.intraday_marks(f.tba_marks, pr), sod, increment_pts)


def watch_prints(spark: SparkSession, base: str, day=AS_OF) -> DataFrame:
    """OK/WARN/FAIL grade per print with trigger codes and the provisional flag."""
    f = feeds(spark, base)
    pr = print_periods(day)
    return intraday.watch_prints(positions_at_prints(f, pr), intraday.intraday_marks(f.tba_marks, pr),
                                 _printed_events(f, start_of_day(day)))


def times_from_start_of_day(day, through_midnight: bool = False) -> Periods:
    """Midnight and each print of the day; ``through_midnight`` adds the end of the day, so the series covers all of it."""
    ends = [start_of_day(as_date(day) + dt.timedelta(days=1))] if through_midnight else []
    times = [start_of_day(day), *print_periods(day).values(), *ends]
    return Periods(times[0], times[-1], DEFAULTS.print_minutes, times)


def books_from_start_of_day(f: Feeds, times: Periods, grid: DataFrame) -> DataFrame:
    """The book at ``times``, scored on last night's grid and stored once, with one row for each state of a lock."""
    return materialize(intraday.print_books(f.rate_locks, f.lock_status_history, grid, times, as_runs=True).select(
        "run_from", "run_to", "lock_id", "loan_id", "status", "channel", "coupon_bucket", "upb", "pt", "price_now_pts", "borrower_buy_price",
        "lock_net_price", "pt_weighted_upb", "econ_usd", "pipeline_mtm_usd", "pipeline_dv01_usd"))


def attribution_at(f: Feeds, books: DataFrame, times: Periods) -> DataFrame:
    """The waterfall of the book and of what hedges have earned, at each of ``times`` but the first."""
    earned = intraday.hedge_value_at_prints(f.hedge_trades, f.tba_marks, times.values())
    return intraday.print_attribution(books, f.funded_loans, earned, prints=times)


def print_attribution(spark: SparkSession, base: str, day=AS_OF) -> DataFrame:
    """Waterfall of book and hedge per print, since the last print and since start of day."""
    f, times = feeds(spark, base), times_from_start_of_day(day)
    return attribution_at(f, books_from_start_of_day(f, times, grid_at(f, as_date(day) - dt.timedelta(days=1))), times)


def decision_records(spark: SparkSession, base: str, day=AS_OF, store_root: str | None = None) -> DataFrame:
    """One JSON decision record per print; without proposals if the day before did not reconcile.

    With ``store_root``, the verdict on the day before is read from there if ``reconcile_intraday`` has stored it.
    """
    f = feeds(spark, base)
    pr, times = print_periods(day), times_from_start_of_day(day)
    before = as_date(day) - dt.timedelta(days=1)
    grid = grid_at(f, before)
    books = books_from_start_of_day(f, times, grid)
    hedge = intraday.hedge_at_prints(f.hedge_trades, f.tba_marks, pr)
    pipeline = intraday.pipeline_from_runs(books, times).where(F.col("print_ts") >= pr.lit(pr.start))
    pos = materialize(intraday.with_hedge(pipeline, hedge))
    watch = intraday.watch_prints(pos, intraday.intraday_marks(f.tba_marks, pr), _printed_events(f, start_of_day(day)))
    verdict = stored_reconciliation(spark, store_root, before) if store_root else None
    blocked = (verdict or reconcile_intraday(spark, base, before, store_root=store_root, grid=grid).first()).proposals_blocked
    proposals = intraday.propose_rebalance(pos, keys=("print_ts", "coupon_bucket"))
    attribution = attribution_at(f, books, times)
    return intraday.decision_records(watch, attribution, proposals, pos, start_of_day(day), blocked)


def reconcile_intraday(spark: SparkSession, base: str, day=AS_OF, tolerance_usd: float = 1.0,
                       tolerance_share: float = 0.001, store_root: str | None = None, grid: DataFrame | None = None) -> DataFrame:
    """The print attribution of a day, taken on to midnight, against the daily waterfall.

    With ``store_root``, the day's verdict is kept there, in place of an earlier one.  ``grid`` is the grid
    fitted on the day, if that is at hand.
    """
    from .nightly import SNAPSHOT_COLUMNS
    from .pnl import daily_attribution_from
    f = feeds(spark, base)
    d = as_date(day)
    both = Periods(d - dt.timedelta(days=1), d)
    # Both grids are fitted, and both days scored on each, in one pass over the status history.
    if grid:
        grids = grid_at(f, both.start).unionByName(grid)
    else:
        grids = materialize(pullthrough.fit_grids(f.rate_locks, f.lock_status_history, f.funded_loans, both.values()))
    each = spark.createDataFrame([(day, g) for day in both.values() for g in both.values()], "as_of_date date, grid_as_of_date date")
    books = materialize(book.lock_risk_on_periods(f.rate_locks, f.lock_status_history, f.tba_marks, grids, both, grid_for_date=F.broadcast(each))
                        .select(*SNAPSHOT_COLUMNS, "grid_as_of_date"))
    daily, same_grid = (daily_attribution_from(f, books.where(F.col("grid_as_of_date") == F.lit(g)), both) for g in (d, both.start))
    night_before = grids.where(F.col("as_of_date") == F.lit(both.start))
    times = times_from_start_of_day(d, through_midnight=True)
    prints = attribution_at(f, books_from_start_of_day(f, times, night_before), times)
    verdict = intraday.reconcile_intraday(prints, daily, same_grid, d, tolerance_usd, tolerance_share)
    if not store_root:
        return verdict
    kept = Store(spark, store_root).replace_partitions(RECONCILIATIONS, verdict, "as_of_date", [d])
    return kept.select(*verdict.columns)


def stored_reconciliation(spark: SparkSession, store_root: str, day) -> Row | None:
    """The stored verdict on a day, or none."""
    store = Store(spark, store_root)
    return store.read(RECONCILIATIONS).where(F.col("as_of_date") == F.lit(as_date(day))).first() if store.exists(RECONCILIATIONS) else None
