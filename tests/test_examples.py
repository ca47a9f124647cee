"""Hand-worked desk examples through the operators, on small rows built here."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from lockdesk.functions.asof import Periods
from lockdesk.operators import attribution, book, position, pullthrough

UTC = dt.timezone.utc


def test_lock_risk_measures_example(spark):
    # UPB 400,000, PT 0.75, buy 100, lock 101.5, now 102.
    df = spark.createDataFrame(
        [(D("400000.00"), 0.75, D("102.000000"), D("101.500000"), D("100.000000"), D("0.500000"))],
        "upb decimal(18,2), pt double, price_now_pts decimal(12,6), lock_net_price decimal(12,6), "
        "borrower_buy_price decimal(12,6), price_move_pts decimal(12,6)")
    r = book.risk_measures(df).first()
    assert r.pt_weighted_upb == pytest.approx(300_000)
    assert r.expected_lock_margin_usd == pytest.approx(4_500)
    assert r.pipeline_mtm_usd == pytest.approx(1_500)
    assert r.econ_usd == pytest.approx(6_000)
    assert r.pipeline_dv01_usd == pytest.approx(156)


def test_itm_buckets_are_right_closed(spark):
    vals = ["-0.75", "-0.7499", "-0.25", "-0.2499", "0.25", "0.2501", "0.75", "0.7501"]
    df = spark.createDataFrame([(D(v),) for v in vals], "m decimal(12,6)")
    got = [r[0] for r in df.select(book.itm_bucket(F.col("m"))).collect()]
    assert got == ["itm_deep", "itm", "itm", "atm", "atm", "otm", "otm", "otm_deep"]


def test_shrink_example(spark):
    # Leaf n 10 at 0.90 under a parent at 0.60 gives 0.66.
    cells = spark.createDataFrame(
        [("leaf", "ctc", "retail", "purchase", "CONV_30", "atm", 10, 0.90),
         ("no_itm", "ctc", "retail", "purchase", "CONV_30", None, 50, 0.60),
         ("status_channel", "ctc", "retail", None, None, None, 80, 0.5),
         ("status", "ctc", None, None, None, None, 90, 0.5),
         ("book", None, None, None, None, None, 100, 0.5)],
        "cell_level string, status string, channel string, purpose string, product string, rate_itm_bucket string, "
        "n_locks bigint, pt_vol double")
    r = pullthrough.pt_shrink(cells).first()
    assert r.pt_parent == pytest.approx(0.60)
    assert r.pt_shrunk == pytest.approx(0.66)


def test_shrink_skips_null_ancestor_rate(spark):
    cells = spark.createDataFrame(
        [("leaf", "ctc", "retail", "purchase", "CONV_30", "atm", 10, None),
         ("no_itm", "ctc", "retail", "purchase", "CONV_30", None, 10, None),
         ("status_channel", "ctc", "retail", None, None, None, 80, 0.5),
         ("status", "ctc", None, None, None, None, 90, 0.4),
         ("book", None, None, None, None, None, 100, 0.3)],
        "cell_level string, status string, channel string, purpose string, product string, rate_itm_bucket string, "
        "n_locks bigint, pt_vol double")
    r = pullthrough.pt_shrink(cells).first()
    assert r.pt_parent == pytest.approx(0.5)
    assert r.pt_shrunk == pytest.approx(0.5)


def test_bridge_continuing_example(spark):
    t = spark.createDataFrame(
        [(dt.date(2026, 9, 11), "L1", "retail", "lock_continuing", 400000.0, 0.75, 102.0, 100.0, 101.0,
          410000.0, 0.70, 102.5, 100.25, 101.0)],
        "as_of_date date, lock_id string, channel string, transition_class string, u0 double, p0 double, x0 double, "
        "b0 double, l0 double, u1 double, p1 double, x1 double, b1 double, l1 double")
    t = (t.withColumn("econ0", F.col("u0") * F.col("p0") * (F.col("x0") - F.col("b0")) / 100)
          .withColumn("econ1", F.col("u1") * F.col("p1") * (F.col("x1") - F.col("b1")) / 100))
    r = attribution.lock_bridge(t).first()
    assert r.d_econ == pytest.approx(457.50)
    assert r.pnl_market == pytest.approx(1500)
    assert r.pnl_pt_revision == pytest.approx(-450)
    assert r.pnl_renego == pytest.approx(-717.50)
    assert r.pnl_upb_change == pytest.approx(157.50)
    assert r.pnl_residual == pytest.approx(-32.50)


def test_pairoff_example(spark):
    ts = dt.datetime(2026, 9, 1, 15, tzinfo=UTC)
    trades = spark.createDataFrame(
        [(1, " SELL", D("1000000.00"), D("101.000000"), ts, D("100.500000")),
         (2, "buy", D("1000000.00"), D("101.000000"), ts + dt.timedelta(days=1), D("100.500000"))],
        "trade_id bigint, side string, notional decimal(18,2), price_pts decimal(12,6), pairoff_ts timestamp, "
        "pairoff_price_pts decimal(12,6)")
    got = {r.pairoff_date: r.pairoff_usd for r in attribution.pairoff_pnl(trades).collect()}
    assert got == {dt.date(2026, 9, 1): pytest.approx(5000), dt.date(2026, 9, 2): pytest.approx(-5000)}


def test_coverage_is_ratio_of_sums(spark):
    pbc = spark.createDataFrame(
        [(dt.date(2026, 9, 10), "UMBS_30_6.0", 90.0, 100.0, 0.0, 100.0, 1.0, 1.0),
         (dt.date(2026, 9, 10), "UMBS_30_6.5", 100.0, 400.0, 0.0, 400.0, 1.0, 1.0)],
        "as_of_date date, coupon_bucket string, hedge_short_usd double, ptwlv_usd double, hfs_upb_usd double, "
        "gross_locked_upb double, pipeline_dv01_usd double, hedge_dv01_usd double")
    r = position.coverage_by_grain(pbc).first()
    assert r.coupon_family == "UMBS_30"
    assert r.pt_coverage == pytest.approx(0.38)


def test_lock_state_spine_with_late_history(spark):
    # A lock locked on the 7th, approved on the 9th, funded on the 10th, sold on the 11th.
    locks = spark.createDataFrame(
        [("L1", "N1", dt.datetime(2026, 9, 7, 15, tzinfo=UTC), dt.datetime(2026, 10, 7, tzinfo=UTC), D("100000.00"),
          D("6.5"), "CONV_30", " Purchase", "primary", "RETAIL ", "UMBS_30_6.5", D("101"), D("100"), D("1"), D("0.5"),
          "sold", None, None)],
        "lock_id string, loan_id string, lock_ts timestamp, expire_ts timestamp, original_upb decimal(18,2), "
        "note_rate decimal(8,5), product string, purpose string, occupancy string, channel string, "
        "coupon_bucket string, lock_net_price decimal(12,6), borrower_buy_price decimal(12,6), "
        "planned_lo_comp_pts decimal(12,6), planned_orig_cost_pts decimal(12,6), status string, "
        "scheduled_close_ts timestamp, facility string")
    h = spark.createDataFrame(
        [("L1", dt.datetime(2026, 9, 9, 10, tzinfo=UTC), "Approved", None, D("101.2"), 20, None, None),
         ("L1", dt.datetime(2026, 9, 9, 10, tzinfo=UTC), "locked", None, D("101.9"), 20, None, None),
         ("L1", dt.datetime(2026, 9, 10, 10, tzinfo=UTC), " funded", D("99000.00"), None, 19, None, None),
         ("L1", dt.datetime(2026, 9, 11, 10, tzinfo=UTC), "sold", None, None, 18, None, None)],
        "lock_id string, status_ts timestamp, status string, upb decimal(18,2), net_price_current decimal(12,6), "
        "days_to_expire int, borrower_buy_price decimal(12,6), lock_net_price decimal(12,6)")
    st = book.lock_states(locks, h, Periods(dt.date(2026, 9, 6), dt.date(2026, 9, 11)))
    got = {r.as_of_date: (r.status, r.upb, r.channel, r.purpose) for r in st.collect()}
    assert dt.date(2026, 9, 6) not in got
    assert got[dt.date(2026, 9, 7)] == ("sold", D("100000.00"), "retail", "purchase")
    assert got[dt.date(2026, 9, 9)][0] == "approved"
    assert got[dt.date(2026, 9, 10)][:2] == ("funded", D("99000.00"))
    assert got[dt.date(2026, 9, 11)][0] == "sold"
    live = book.lock_states(locks, h, Periods(dt.date(2026, 9, 6), dt.date(2026, 9, 11)), open_only=True)
    assert sorted(r.as_of_date for r in live.collect()) == [dt.date(2026, 9, 9), dt.date(2026, 9, 10)]
