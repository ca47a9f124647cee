"""Intraday checks: attribution from start of day, reconciliation, decision records, filtered scans."""

import datetime as dt
import json
import re

import pandas
import pytest

from pyspark.sql import functions as F

from lockdesk.functions.asof import Periods
from lockdesk.operators import intraday as ops, pullthrough
from lockdesk.operators.attribution import COMPONENTS, lock_transitions
from lockdesk.operators.book import lock_states
from lockdesk.plans import intraday
from lockdesk.plans.common import feeds, grid_at
from lockdesk.sources.schemas import schema
from lockdesk.sources.store import fresh_root

UTC = dt.timezone.utc
DAY = dt.date(2026, 9, 11)


def test_attribution_counts_from_start_of_day(spark):
    # One open lock of 100,000 at PT 0.5: its price gains a point before the first print and another after it.
    t = [dt.datetime(2026, 9, 11, 0, 0, tzinfo=UTC), dt.datetime(2026, 9, 11, 13, 30, tzinfo=UTC),
         dt.datetime(2026, 9, 11, 13, 45, tzinfo=UTC)]
    books = spark.createDataFrame([(t[i], "L", "N", "locked", "retail", 100_000.0, 0.5, 101.0 + i, 100.0, 101.0) for i in range(3)],
                                  "print_ts timestamp, lock_id string, loan_id string, status string, channel string, "
                                  "upb double, pt double, price_now_pts double, borrower_buy_price double, lock_net_price double")
    funded = spark.createDataFrame([], "loan_id string, fund_ts timestamp")
    earned = spark.createDataFrame([(at, v) for at, v in zip(t, (10.0, 4.0, -1.0))], "print_ts timestamp, hedge_value_usd double")
    first, second = ops.print_attribution(books, funded, earned).orderBy("print_ts").collect()
    assert (first.hedge_pnl_usd, first.net_pnl_usd) == (-6, pytest.approx(494))
    assert (second.sod_hedge_pnl_usd, second.sod_net_pnl_usd) == (-11, pytest.approx(989))
    assert first.pnl_market == pytest.approx(500) and first.sod_pnl_market == pytest.approx(500)
    assert second.pnl_market == pytest.approx(500) and second.sod_pnl_market == pytest.approx(1000)
    assert not first.dirty


@pytest.mark.parametrize("moves, daily, blocked", [
    ([600.0, 350.5], 1000.0, False), ([600.0, 300.0], 1000.0, True), ([], 1000.0, True), ([5.0], None, True)])
def test_reconciliation_can_miss(spark, moves, daily, blocked):
    prints = spark.createDataFrame([(m,) for m in moves], "d_econ double")
    days = spark.createDataFrame([(DAY, daily)] if daily is not None else [], "as_of_date date, d_econ double")
    # On the prints' grid the day comes to 950; the other 50 are the effect of the newer grid.
    same_grid = spark.createDataFrame([(DAY, 950.0)], "as_of_date date, d_econ double")
    r = ops.reconcile_intraday(prints, days, same_grid, DAY).first()
    assert r.grid_effect_usd == (None if daily is None else 50.0) and (r.difference_usd or 0) < 1
    assert r.proposals_blocked is blocked and r.reconciled is not blocked and r.n_prints == len(moves)


@pytest.mark.parametrize("blocked", [False, True])
def test_decision_record(spark, blocked):
    at = dt.datetime(2026, 9, 11, 14, 0, tzinfo=UTC)
    pos = spark.createDataFrame([(at, "C", 5e6, 0.0, 0.0, 0.0, 100.0, 2e6, 50.0)],
                                "print_ts timestamp, coupon_bucket string, " +
                                ", ".join(f"{c} double" for c in ops.PRINT_POSITION_COLUMNS[2:]))
    watch = spark.createDataFrame([(at, "FAIL", ["NET_DV01_LIMIT"], False, 0.4, 0.5)],
                                  "print_ts timestamp, status string, triggers array<string>, provisional boolean, "
                                  "pt_coverage double, net_dv01_pct double")
    moves = ["d_econ", *COMPONENTS, "pnl_residual", "hedge_pnl_usd", "net_pnl_usd"]
    names = moves + ["sod_" + c for c in moves]
    att = spark.createDataFrame([(at, False, *[float(i) for i in range(len(names))])],
                                "print_ts timestamp, dirty boolean, " + ", ".join(f"{c} double" for c in names))
    props = ops.propose_rebalance(pos, keys=("print_ts", "coupon_bucket"))
    sod = dt.datetime(2026, 9, 11, tzinfo=UTC)
    made = ops.decision_records(watch, att, props, pos, sod, blocked)
    text = made.first().decision_json
    assert text == made.first().decision_json
    rec = json.loads(text)
    assert rec["sod_ts"].startswith("2026-09-11T00:00") and rec["auto_execute"] is False
    assert rec["attribution"]["since_start_of_day"]["d_econ"] == len(moves)
    assert [(r["action"], r["size_usd"]) for r in rec["recommendations"]] == ([] if blocked else [("SELL", 3e6)])


def test_one_day_of_events_filters_at_the_scan(spark, sf0001):
    plan = intraday._printed_events(feeds(spark, sf0001), DAY)._jdf.queryExecution().toString()
    assert "GreaterThan(event_ts" in plan and "GreaterThan(ingested_ts" in plan


def test_day_jobs_run(spark, sf0001):
    records = intraday.decision_records(spark, sf0001).collect()
    assert len(records) == 27
    assert intraday.reconcile_intraday(spark, sf0001).first().n_prints == 28


def test_records_take_the_stored_verdict_on_the_day_before(spark, sf0001, monkeypatch):
    root = fresh_root(spark, "verdicts")
    before = DAY - dt.timedelta(days=1)
    assert intraday.stored_reconciliation(spark, root, before) is None
    # A tolerance below zero blocks any day.
    made = intraday.reconcile_intraday(spark, sf0001, before, -1.0, -1.0, store_root=root).first()
    assert made.proposals_blocked and intraday.stored_reconciliation(spark, root, before).asDict() == made.asDict()
    assert intraday.stored_reconciliation(spark, root, DAY) is None
    monkeypatch.setattr(intraday, "reconcile_intraday", None)  # not run again
    records = [json.loads(r.decision_json) for r in intraday.decision_records(spark, sf0001, store_root=root).collect()]
    assert len(records) == 27 and not any(r["recommendations"] for r in records)


def test_a_time_off_the_quarter_hour_sees_what_came_before_it(spark):
    at = lambda h, m: dt.datetime(2026, 9, 11, h, m, tzinfo=UTC)
    lock = {"lock_id": "L", "loan_id": "N", "lock_ts": at(9, 0), "status": "locked", "original_upb": 1}
    locks = spark.createDataFrame([lock], "lock_id string, loan_id string, lock_ts timestamp, status string, original_upb int")
    for c in schema("rate_locks").fieldNames():
        locks = locks if c in lock else locks.withColumn(c, F.lit(None).cast(schema("rate_locks")[c].dataType))
    rows = [("L", at(9, 0), "locked"), ("L", at(16, 5), "ctc"), ("L", at(16, 8), "scheduled")]
    history = spark.createDataFrame(rows, "lock_id string, status_ts timestamp, status string")
    for c in schema("lock_status_history").fieldNames():
        history = history if c in history.columns else history.withColumn(c, F.lit(None).cast(schema("lock_status_history")[c].dataType))
    seen = lambda t: lock_states(locks, history, Periods(t, t, 15), name="at").first().status
    assert [seen(at(16, m)) for m in (4, 5, 7, 8)] == ["locked", "ctc", "ctc", "scheduled"]


def test_hedges_earn_in_marks_and_in_cash(spark):
    at = lambda h, day=11: dt.datetime(2026, 9, day, h, tzinfo=UTC)
    trades = spark.createDataFrame([
        (1, at(1, 10), " C", "sell ", 1e6, 101.0, None, None), (2, at(1, 10), "C", "SELL", 1e6, 101.0, at(14), 100.5),
        (3, at(15), "C", "BUY", 2e6, 100.0, None, None), (4, at(1, 9), "C", "SELL", 1e6, 101.0, at(2, 10), 90.0),
        (5, at(1, 10), "unmarked", "SELL", 1e6, 101.0, None, None)],
        "trade_id long, trade_ts timestamp, coupon_bucket string, side string, notional double, price_pts double, "
        "pairoff_ts timestamp, pairoff_price_pts double").withColumn("counterparty", F.lit("x"))
    marks = spark.createDataFrame([(dt.date(2026, 9, 10), "C", None, 100.0), (DAY, "C", at(14), 99.0)],
                                  "as_of_date date, coupon_bucket string, print_ts timestamp, tba_price_pts double")
    got = ops.hedge_value_at_prints(trades, marks, [at(0), at(14), at(16)]).orderBy("print_ts").collect()
    # At midnight both sold lots are up a point; by 14:00 one has two points, the other half a point in cash; the bought one loses.
    assert [r.hedge_value_usd for r in got] == [20_000, 25_000, 25_000 - 20_000]


def test_waterfall_of_states_equals_that_of_every_print(spark, sf0001):
    f, day = feeds(spark, sf0001), DAY
    grid, times = grid_at(f, day - dt.timedelta(days=1)), intraday.times_from_start_of_day(day, through_midnight=True)
    states = intraday.books_from_start_of_day(f, times, grid)
    every = ops.print_books(f.rate_locks, f.lock_status_history, grid, times)
    assert states.count() * 5 < every.count()
    earned = ops.hedge_value_at_prints(f.hedge_trades, f.tba_marks, times.values())
    got, want = (ops.print_attribution(b, f.funded_loans, earned, prints=p).orderBy("print_ts").toPandas() for b, p in ((states, times), (every, None)))
    assert len(got) == len(times.values()) - 1
    pandas.testing.assert_frame_equal(got, want, atol=1e-6)


def test_reconciliation_fits_both_grids_in_one_pass(spark, sf0001, monkeypatch):
    fitted, fit = [], pullthrough.pt_resolved_locks_multi
    monkeypatch.setattr(pullthrough, "pt_resolved_locks_multi", lambda *a: fitted.append(a[3]) or fit(*a))
    intraday.reconcile_intraday(spark, sf0001)
    assert fitted == [[DAY - dt.timedelta(days=1), DAY]]


def test_snapshots_are_paired_without_a_shuffle_by_date(spark):
    snaps = spark.createDataFrame(
        [(dt.date(2026, 9, d), i, i, "locked", "retail", 100.0, 0.5, 101.0, 99.0, 100.0) for i, d in (("a", 1), ("a", 2), ("b", 1), ("c", 2))],
        "as_of_date date, lock_id string, loan_id string, status string, channel string, upb double, pt double, price_now_pts double, "
        "borrower_buy_price double, lock_net_price double").repartition(4, "lock_id").persist()
    moves = lock_transitions(snaps, spark.createDataFrame([], schema("funded_loans")))
    assert not re.search(r"hashpartitioning\(as_of_date#\d+, lock_id", moves._jdf.queryExecution().executedPlan().toString())
    second = moves.where(F.col("as_of_date") == dt.date(2026, 9, 2)).select("lock_id", "transition_class").collect()
    assert sorted(map(tuple, second)) == [("a", "lock_continuing"), ("b", "fallout"), ("c", "new_lock")]
