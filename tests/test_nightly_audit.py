"""The audit log of nightly runs: steps, gates and failures."""

import datetime as dt
import tempfile

import pytest

from lockdesk.functions.asof import Periods
from lockdesk.plans import nightly
from lockdesk.sources.store import Store, work_dir

DAY = dt.date(2026, 9, 11)


def test_a_step_that_fails_leaves_a_row(spark):
    store = Store(spark, tempfile.mkdtemp(dir=work_dir(spark)))
    audit = nightly.RunLog(store, "run", dt.datetime(2026, 9, 11, tzinfo=dt.timezone.utc), DAY, Periods(DAY - dt.timedelta(days=5), DAY))
    audit.step("good", lambda: spark.range(3))
    with pytest.raises(ValueError):
        audit.step("bad", lambda: int("x"))
    good, bad = nightly.run_audit(store).orderBy("step", ascending=False).collect()
    assert (good.step, good.status, good.row_count, good.restate_from) == ("good", "OK", 3, dt.date(2026, 9, 6))
    assert (bad.status, bad.row_count) == ("ERROR", None) and "ValueError" in bad.notes


def test_two_nights(spark, sf0001):
    rows = nightly.nightly_run_audit(spark, sf0001).collect()
    assert len({r.run_id for r in rows}) == 2 and {r.run_as_of for r in rows} == {dt.date(2026, 9, 10), DAY}
    steps = [r for r in rows if r.checked_date is None]
    assert sorted(r.step for r in steps if r.run_as_of == DAY) == [
        "attribution_daily", "lock_snapshots", "position_by_coupon", "position_rollup", "pt_beta", "pt_grid"]
    assert all(r.status == "OK" for r in steps) and len(rows) == 2 * (6 + 6 * 6)
    counts = {r.checked_date: r.row_count for r in rows if r.run_as_of == DAY and r.step == "gate_no_rows"}
    assert sum(counts.values()) == next(r.row_count for r in steps if r.step == "lock_snapshots" and r.run_as_of == DAY)
    assert all(r.notes for r in rows if r.status in ("FAIL", "WARN"))
