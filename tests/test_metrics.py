"""Monthly metric views, graded prints and rate-sheet exposure on hand-worked rows."""

import datetime as dt

import pytest

from lockdesk.operators import intraday, metrics
from lockdesk.operators.attribution import COMPONENTS

UTC = dt.timezone.utc
AUG, SEP = dt.date(2026, 8, 1), dt.date(2026, 9, 1)


def doubles(spark, rows, **keys):
    """Rows given as dicts: ``keys`` have their own types, all other columns are doubles."""
    names = list(dict.fromkeys(n for r in rows for n in r))
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 ", ".join(f"{n} {keys.get(n, 'double')}" for n in names))


def test_monthly_attribution_keeps_edges_and_sums_flows(spark):
    flows = dict.fromkeys(["d_econ", *COMPONENTS, "pnl_residual", "net_desk_pnl_usd"], 1.0)
    day = lambda d, sod, eod, market, hedge: flows | {
        "as_of_date": d, "econ_sod": sod, "econ_eod": eod, "pnl_market": market, "hedge_pnl_usd": hedge}
    daily = doubles(spark, [day(dt.date(2026, 8, 28), 10.0, 20.0, 4.0, -3.0), day(dt.date(2026, 8, 31), 20.0, 50.0, 6.0, -6.0),
                            day(dt.date(2026, 9, 1), 50.0, 45.0, -1.0, 0.0)], as_of_date="date")
    aug, sep = metrics.monthly_attribution(daily).orderBy("month").collect()
    assert (aug.month, aug.econ_sod, aug.econ_eod, aug.d_econ, aug.pnl_market) == (AUG, 10.0, 50.0, 2.0, 10.0)
    assert aug.hedge_offset_ratio == pytest.approx(9 / 12)  # market 10 and pull-through revisions 2
    assert (sep.month, sep.econ_sod, sep.econ_eod) == (SEP, 50.0, 45.0)
    assert sep.hedge_offset_ratio is None  # nothing to offset


def test_monthly_position_takes_the_last_balance(spark):
    day = lambda d, ptwlv, short: {"as_of_date": d, "ptwlv_usd": ptwlv, "hfs_upb_usd": 20.0, "hedge_short_usd": short,
                                   "pipeline_dv01_usd": 4.0, "hedge_dv01_usd": 3.0}
    rollup = doubles(spark, [day(dt.date(2026, 8, 28), 500.0, 1.0), day(dt.date(2026, 8, 31), 80.0, 90.0),
                             day(dt.date(2026, 9, 1), -20.0, 5.0)], as_of_date="date")
    hedge = doubles(spark, [{"as_of_date": dt.date(2026, 8, d), "hedge_pnl_usd": 2.0, "pairoff_usd": 1.0} for d in (28, 31)],
                    as_of_date="date")
    aug, sep = metrics.semi_additive_rollup(rollup, hedge).orderBy("month").collect()
    assert (aug.last_date, aug.ptwlv_usd, aug.hedge_pnl_usd, aug.pairoff_usd) == (dt.date(2026, 8, 31), 80.0, 4.0, 2.0)
    assert aug.pt_coverage == pytest.approx(0.9) and aug.duration_coverage == pytest.approx(0.75)
    assert sep.hedge_pnl_usd is None and sep.pt_coverage is None  # no hedges, and nothing to hedge


def test_prints_are_graded(spark):
    at = [dt.datetime(2026, 9, 11, 14, m, tzinfo=UTC) for m in (0, 15, 30)]
    position = lambda t, short, dv01: dict.fromkeys(intraday.PRINT_POSITION_COLUMNS[2:], 0.0) | {
        "print_ts": t, "coupon_bucket": "C", "ptwlv_usd": 100.0, "hedge_short_usd": short, "pipeline_dv01_usd": 10.0,
        "hedge_dv01_usd": dv01}
    positions = doubles(spark, [position(at[0], 100.0, 10.0), position(at[1], 100.0, 10.0), position(at[2], 10.0, 1.0)],
                        print_ts="timestamp", coupon_bucket="string")
    marks = doubles(spark, [{"print_ts": t, "coupon_bucket": "C", "mark_pts": p} for t, p in zip(at, (100.0, 100.25, 100.25))],
                    print_ts="timestamp", coupon_bucket="string")
    printed = doubles(spark, [{"print_ts": at[0], "upb": 4.0, "late_arrival_ind": True},
                              {"print_ts": at[1], "upb": 5.0, "late_arrival_ind": True},
                              {"print_ts": at[2], "upb": 50.0, "late_arrival_ind": False}],
                      print_ts="timestamp", late_arrival_ind="boolean")
    got = intraday.watch_prints(positions, marks, printed).orderBy("print_ts").collect()
    assert [r.status for r in got] == ["OK", "WARN", "FAIL"]
    assert [r.triggers for r in got] == [[], ["TBA_JUMP"], ["PT_COVERAGE_BAND", "NET_DV01_LIMIT"]]
    assert [r.provisional for r in got] == [False, True, False]


def test_rate_sheet_exposure_is_one_increment_at_most(spark):
    at = [dt.datetime(2026, 9, 11, 14, m, tzinfo=UTC) for m in (0, 15)]
    lock = lambda t, status, itm: {"print_ts": t, "coupon_bucket": "C", "status": status, "itm_bucket": itm, "upb": 2000.0,
                                   "pt_weighted_upb": 1000.0}
    books = doubles(spark, [lock(at[0], "locked", "atm"), lock(at[1], "locked", "atm"), lock(at[1], "locked", "otm"),
                            lock(at[1], "locked", "itm_deep"), lock(at[1], "withdrawn", "atm")],
                    print_ts="timestamp", coupon_bucket="string", status="string", itm_bucket="string")
    marks = doubles(spark, [{"print_ts": t, "coupon_bucket": "C", "mark_pts": p} for t, p in zip(at, (100.1, 100.5))],
                    print_ts="timestamp", coupon_bucket="string")
    before = doubles(spark, [{"coupon_bucket": "C", "tba_price_pts": 100.0}], coupon_bucket="string")
    small, large = intraday.rate_sheet_exposure(books, marks, before).orderBy("print_ts").collect()
    assert (small.n_locks, small.sheet_increments, small.margin_at_risk_usd) == (1, 0, 0.0)
    assert (large.n_locks, large.exposed_upb, large.sheet_increments) == (2, 4000.0, 1)
    assert large.margin_at_risk_usd == pytest.approx(2.5)
