"""Properties every run must keep, checked on the delivered extract."""

import pytest
from pyspark.sql import functions as F

from lockdesk.operators import attribution
from lockdesk.plans import book, pnl
from lockdesk.plans.common import feeds, run_snapshots


@pytest.fixture(scope="module")
def bridge(spark, sf001):
    f = feeds(spark, sf001)
    return pnl.bridge_from(f, run_snapshots(f)).persist()


def test_bridge_ties_out(bridge):
    comps = attribution.COMPONENTS + ["pnl_residual"]
    bad = bridge.where(F.abs(sum(F.col(c) for c in comps) - F.col("d_econ")) > 1e-6).count()
    assert bad == 0


def test_one_bridge_row_per_lock_and_date(bridge):
    assert bridge.count() == bridge.select("as_of_date", "lock_id").distinct().count()


def test_continuing_residual_closed_form(spark, sf001):
    f = feeds(spark, sf001)
    t = attribution.lock_transitions(run_snapshots(f), f.funded_loans)
    b = attribution.lock_bridge(t).join(t.select("as_of_date", "lock_id", "u0", "p0", "b0", "u1", "p1", "b1"),
                                        ["as_of_date", "lock_id"])
    cont = b.where(F.col("transition_class") == "lock_continuing")
    closed = (F.col("u1") * F.col("p1") - F.col("u0") * F.col("p0")) * (F.col("b1") - F.col("b0")) / 100
    assert cont.where(F.abs(F.col("pnl_residual") - closed) > 1e-6).count() == 0


def test_first_date_is_all_new(bridge):
    first = bridge.agg(F.min("as_of_date")).first()[0]
    classes = {r[0] for r in bridge.where(F.col("as_of_date") == first).select("transition_class").distinct().collect()}
    assert classes <= {"new_lock", "new_hfs"}


def test_channels_sum_to_daily(spark, sf001, bridge):
    daily = pnl.attribution_daily(spark, sf001)
    ch = attribution.attribution_by_channel(bridge).groupBy("as_of_date").agg(
        F.sum("d_econ").alias("d"), F.sum("econ_sod").alias("s"))
    j = daily.join(ch, "as_of_date")
    assert j.count() == daily.count()
    assert j.where((F.abs(F.col("d") - F.col("d_econ")) > 1e-4) | (F.abs(F.col("s") - F.col("econ_sod")) > 1e-4)).count() == 0
    assert daily.where(F.abs(F.col("econ_eod") - F.col("econ_sod") - F.col("d_econ")) > 1e-4).count() == 0


def test_cell_levels_total_alike(spark, sf001):
    cells = book.pt_cells(spark, sf001)
    totals = {r[0]: r[1] for r in cells.groupBy("cell_level").agg(F.sum("n_locks")).collect()}
    assert len(totals) == 5 and len(set(totals.values())) == 1


def test_grid_keeps_lock_count(spark, sf001):
    risk = book.lock_risk(spark, sf001)
    assert risk.count() == risk.select("lock_id").distinct().count()


def test_backfill_uses_grid_in_force(spark, sf001):
    """Each backfilled date equals that date's snapshot scored with the newest grid not after it."""
    import datetime as dt
    from lockdesk.functions.asof import Periods
    from lockdesk.plans.common import grid_at, snapshots
    f = feeds(spark, sf001)
    bf = pnl.backfill_snapshots(f, dt.date(2026, 9, 5), dt.date(2026, 9, 8), [dt.date(2026, 8, 31), dt.date(2026, 9, 7)])
    cols = ["as_of_date", "lock_id", "status", "pt", "pt_source", "econ_usd"]
    for day, g in [(dt.date(2026, 9, 6), dt.date(2026, 8, 31)), (dt.date(2026, 9, 7), dt.date(2026, 9, 7))]:
        want = snapshots(f, Periods(day, day), grid_at(f, g)).select(*cols)
        got = bf.where(F.col("as_of_date") == day)
        assert got.where(F.col("grid_as_of_date") != g).count() == 0
        assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.collect())


def test_multi_date_fit_equals_single_fits(spark, sf001):
    import datetime as dt
    from lockdesk.operators import pullthrough
    f = feeds(spark, sf001)
    dates = [dt.date(2026, 6, 1), dt.date(2026, 7, 27), dt.date(2026, 9, 11)]
    multi = pullthrough.fit_grids(f.rate_locks, f.lock_status_history, f.funded_loans, dates)
    def key(r):
        return tuple((x is None, str(x)) for x in r)
    for d in dates:
        one = pullthrough.fit_grid(f.rate_locks, f.lock_status_history, f.funded_loans, d)
        assert sorted(map(tuple, multi.where(F.col("as_of_date") == d).collect()), key=key) == \
            sorted(map(tuple, one.collect()), key=key)
