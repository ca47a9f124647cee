"""Policy history, forecast backtest, late arrivals, metric requests, rate shocks and feed breaks on hand-worked rows."""

import datetime as dt

import pytest

from lockdesk.operators import events, lifecycle, position, pullthrough, scenario

UTC = dt.timezone.utc
day = lambda d, m=9: dt.date(2026, m, d)
at = lambda d, h=12, m=9: dt.datetime(2026, m, d, h, tzinfo=UTC)


def test_each_day_is_judged_by_the_policy_in_force(spark):
    rollup = spark.createDataFrame([(day(1), 1.0, 0.0), (day(2), 1.3, 0.01), (day(3), 1.15, -0.045), (day(4), None, 0.02),
                                    (day(7), 0.8, -0.041), (day(8), 1.2, 0.04)],
                                   "as_of_date date, pt_coverage double, net_dv01_pct double")
    policies = spark.createDataFrame([(day(1), 0.7, 1.2, 0.05), (day(3), 0.8, 1.1, 0.04), (day(30), 0.0, 9.0, 9.0)],
                                     "policy_as_of date, coverage_low double, coverage_high double, net_dv01_limit double")
    got = {}
    for r in position.hedge_policy_history(rollup, policies).orderBy("as_of_date").collect():
        got.setdefault(r.test, []).append((r.policy_as_of.day, r.breached, r.days_in_breach))
    assert got["pt_coverage_band"] == [(1, False, 0), (1, True, 1), (3, True, 2), (3, True, 3), (3, False, 0), (3, True, 1)]
    assert got["net_dv01_limit"] == [(1, False, 0), (1, False, 0), (3, True, 1), (3, False, 0), (3, True, 1), (3, False, 0)]


def test_backtest_leaves_open_locks_out_of_sums(spark):
    books = spark.createDataFrame(
        [(day(1), i, s, None, 100, 0.5, at(e)) for i, s, e in (("a", "locked", 20), ("b", "ctc", 20), ("c", "locked", 20), ("d", "funded", 20), ("e", "locked", 1))],
        "as_of_date date, lock_id string, status string, channel string, upb int, pt double, expire_ts timestamp")
    outcomes = spark.createDataFrame([("a", "funded"), ("b", "fallout"), ("c", "unresolved"), ("d", "funded"), ("e", "fallout")],
                                     "lock_id string, outcome string")
    fresh, past = pullthrough.funding_forecast_backtest(books, outcomes).orderBy("past_expiry").collect()
    assert (fresh.n_locks, fresh.n_unresolved, fresh.resolved_upb, fresh.forecast_upb, fresh.funded_upb) == (3, 1, 200, 100, 100)
    assert (fresh.error_usd, fresh.forecast_rate, fresh.realized_rate) == (0, 0.5, 0.5)
    assert (past.n_locks, past.error_usd, past.realized_rate) == (1, 50, 0)


def test_late_events_fill_the_triangle(spark):
    rows = [(1, at(8), at(8), "Lock ", 10), (1, at(8), at(8), "Lock ", 10), (2, at(8), at(10), "lock", 5), (3, at(8), at(7), "lock", 1),
            (4, at(8), at(20), "lock", 7), (5, at(11), at(12), "fund", 3)]
    ev = spark.createDataFrame([(*r, "x", "y") for r in rows], "event_id long, event_ts timestamp, ingested_ts timestamp, "
                               "event_type string, upb int, status_before string, status_after string")
    got = [(r.event_date.day, r.event_type, r.lag_days, r.n_events, int(r.upb_usd), r.n_missed)
           for r in events.late_arrival_triangle(ev, day(11), 5).orderBy("event_date", "lag_days").collect()]
    assert got == [(8, "lock", 0, 2, 11, 1), (8, "lock", 1, 2, 11, 1), (8, "lock", 2, 3, 16, 1), (8, "lock", 3, 3, 16, 1), (11, "fund", 0, 0, 0, 0)]


def test_borrowers_react_to_a_shock(spark):
    risk = spark.createDataFrame([("a", "locked", "retail", "purchase", "P", "C", 1_000_000, "100.5", "100", "99.5")],
                                 "lock_id string, status string, channel string, purpose string, product string, coupon_bucket string, "
                                 "upb int, price_now_pts string, lock_net_price string, borrower_buy_price string")
    risk = risk.selectExpr(*risk.columns[:7], *[f"cast({c} as decimal(12,6)) {c}" for c in risk.columns[7:]])
    cell = lambda bucket, pt: (day(11), "locked", "retail", "purchase", "P", bucket, 9, pt)
    grid = spark.createDataFrame([cell("otm", 0.8), cell("itm_deep", 0.4)], "as_of_date date, status string, channel string, "
                                 "purpose string, product string, rate_itm_bucket string, n_locks long, pt_forecast double")
    lots = spark.createDataFrame([("C", 600_000.0, 300.0), ("H", 1e6, None)], "coupon_bucket string, short_usd double, lot_dv01_usd double")
    durations = spark.createDataFrame([("P", "C", 4.0)], "product string, coupon_bucket string, duration double")
    got = {(r.shock_bps, r.coupon_bucket): r for r in scenario.rate_shock_ladder(risk, lots, grid, durations, [0, 50]).collect()}
    assert len(got) == 4 and got[50, "H"].pt_coverage is None and got[50, "H"].net_change_usd == 0
    # Half a percent up takes two points off the price: 98.5 is deep in the money for the desk, and fewer borrowers close.
    up = got[50, "C"]
    assert (up.ptwlv_usd, got[0, "C"].ptwlv_usd) == (400_000, 800_000)
    assert up.pipeline_change_usd == pytest.approx(400_000 * -0.01 - 800_000 * 0.01) and up.hedge_change_usd == 15_000
    assert up.pt_coverage == pytest.approx(1.5)


def test_each_kind_of_break_is_found(spark):
    locks = spark.createDataFrame([("L1", "N1", at(1), " Funded", 1), ("L2", "N2", at(1), "sold", 1), ("L3", "N3", at(1), "locked", 1), ("L4", "N4", at(1), "funded", 1)],
                                  "lock_id string, loan_id string, lock_ts timestamp, status string, original_upb int")
    history = spark.createDataFrame([("L3", at(2), "expired"), ("L3", at(3), "locked"), ("L1", at(2), "funded"), ("L3", at(20), "sold")],
                                    "lock_id string, status_ts timestamp, status string")
    history = history.selectExpr("*", "1 upb", "1.0 net_price_current", "1 days_to_expire", "1.0 borrower_buy_price", "1.0 lock_net_price")
    funded = spark.createDataFrame([("N1", "L1", at(5), 2), ("N4", "L4", at(5), 2), ("N8", None, at(5), 2), ("N9", "L9", at(5), 2)],
                                   "loan_id string, lock_id string, fund_ts timestamp, funded_upb int")
    draws = spark.createDataFrame([(11, "N1", day(9), 3), (14, "N4", None, 3), (18, "N8", day(9), 3), (15, "N5", day(9), 3), (16, None, day(9), 3)],
                                  "draw_id long, loan_id string, repay_date date, draw_upb int")
    sales = spark.createDataFrame([(21, "N1", day(5), 4), (24, "N4", day(4), 4), (25, "N4", day(6), 4), (26, None, day(6), 4), (27, None, day(6), 4)],
                                  "sale_id long, loan_id string, sale_date date, sold_upb int")
    got = {}
    for r in lifecycle.loan_lifecycle_breaks(locks, history, funded, draws, sales, day(11)).collect():
        got.setdefault(r.break_type, set()).add(r.record_id)
    assert got == {
        "lock_without_funding": {"L2"}, "open_after_end": {"L3"}, "funding_without_lock": {"N8", "N9"}, "funding_without_draw": {"N9"},
        "draw_without_funding": {"15", "16"}, "sale_without_funding": {"26", "27"}, "sale_before_funding": {"24"},
        "sale_not_repaid": {"24", "25"}, "repeated_sale": {"24", "25"}}
