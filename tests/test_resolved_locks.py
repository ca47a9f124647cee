"""Training rows and grids: busy locks train like others, dates don't multiply the work, and a grid is fitted once."""

import datetime as dt

from pyspark.sql import functions as F

from lockdesk.operators import pullthrough
from lockdesk.plans.common import feeds
from lockdesk.sources.schemas import schema

DATES = [dt.date(2026, 6, 1), dt.date(2026, 9, 7)]


def test_locks_with_many_rows_are_aggregated_like_others(spark):
    heads = spark.createDataFrame([("a", 5), ("b", 2), ("c", 9), ("b", 2)], "lock_id string, until int")
    rows = spark.createDataFrame([("a", 1), ("a", 4), ("a", 7), ("b", 1), ("b", 3), (None, 1), ("d", 1)], "lock_id string, at int")
    latest = F.max(F.when(F.col("at") < F.col("until"), F.col("at")))
    for often in (0, 2, 10_000):
        got = pullthrough._with_history(heads, rows, ["until"], latest, often).select("lock_id", "found").collect()
        assert sorted(map(tuple, got)) == [("a", 4), ("b", 1), ("b", 1), ("c", None)]


def test_fit_dates_multiply_rows_only_after_the_joins(spark, sf0001):
    f = feeds(spark, sf0001)
    rows = pullthrough.pt_resolved_locks_multi(f.rate_locks, f.lock_status_history, f.funded_loans, DATES)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Join")


def test_a_fitted_grid_no_longer_reads_the_feeds(spark, sf0001):
    f = feeds(spark, sf0001)
    inputs = f.rate_locks, f.lock_status_history, f.funded_loans
    assert pullthrough.fit_grid(*inputs, DATES[1]).inputFiles() == []
    assert pullthrough.fit_grids(*inputs, DATES).inputFiles() == []


def test_locks_without_open_rows_train_as_locked(spark):
    at = lambda d: dt.datetime(2026, 8, d, tzinfo=dt.timezone.utc)
    locks = spark.createDataFrame([{"lock_id": i, "lock_ts": at(1), "expire_ts": at(20), "status": "expired"} for i in "abc"], schema("rate_locks"))
    history = [{"lock_id": i, "status_ts": at(d), "status": s, "days_to_expire": 3} for i, d, s in (("a", 5, " CTC"), ("b", 5, "odd"), ("b", 21, "locked"))]
    funded = spark.createDataFrame([], schema("funded_loans"))
    for rows, first in ((history, ("a", "ctc", 3)), ([], ("a", "locked", 15))):
        got = pullthrough.pt_resolved_locks(locks, spark.createDataFrame(rows, schema("lock_status_history")), funded, DATES[1])
        assert sorted(map(tuple, got.select("lock_id", "status", "days_to_expire").collect())) == [first, ("b", "locked", 15), ("c", "locked", 15)]


def test_history_is_dealt_to_all_shuffle_partitions(spark, sf0001):
    f = feeds(spark, sf0001)
    rows = pullthrough.pt_resolved_locks(f.rate_locks, f.lock_status_history, f.funded_loans, DATES[1])
    assert "REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()


def test_more_history_is_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    f = feeds(spark, sf0001)
    monkeypatch.setattr(pullthrough, "TASK_ROWS", 50)
    tasks = -(-(f.rate_locks.count() + f.lock_status_history.count()) // 50)
    rows = pullthrough.pt_resolved_locks(f.rate_locks, f.lock_status_history, f.funded_loans, DATES[1])
    assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in rows._jdf.queryExecution().executedPlan().toString()
