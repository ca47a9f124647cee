"""Worked examples of the warehouse borrowing base, the route replay, the month-end close and the funding curve."""

import datetime as dt
from lockdesk.operators import rollforward

D = dt.date


def at(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_each_month_starts_where_the_one_before_ended(spark, odd):
    feed = lambda name: spark.read.parquet(f"{odd}/{name}.parquet")
    rows = rollforward.monthly_rollforward(feed("rate_locks"), feed("lock_status_history"), D(2026, 1, 1), D(2026, 6, 1)).collect()
    at_month = {(r.channel, r.month.month): r for r in rows}
    assert len({m for _, m in at_month}) == 6
    for (channel, month), r in at_month.items():
        before = at_month.get((channel, month - 1))
        if before:
            assert (r.open_start, r.hfs_start) == (before.open_end, before.hfs_end)


def test_funding_curve_by_hand(spark):
    ends = spark.createDataFrame([("a", "x", 1, "funded"), ("b", "x", 1, None), ("c", "x", 3, "fallout"), ("d", "x", 3, "funded"), ("e", None, 0, None)],
                                 "lock_id string, channel string, days int, ending string")
    got = {(r.channel, r.day): r for r in rollforward.funding_curve(ends).collect()}
    assert set(got) == {("x", 0), ("x", 1), ("x", 2), ("x", 3), (None, 0)}
    assert [got["x", d].at_risk for d in range(4)] == [4, 4, 2, 2]
    assert [got["x", d].open_share for d in range(4)] == [1.0, 0.75, 0.75, 0.0]
    assert (got["x", 3].funded_share, got["x", 3].fallout_share) == (0.25 + 0.375, 0.375)
