"""Stored tables: partition replacement, frozen dates, emptied dates, idempotent reruns."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from lockdesk.plans import nightly
from lockdesk.sources.store import Store, work_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_partitions_keeps_others_and_clears_empty(spark):
    store = Store(spark, tempfile.mkdtemp(dir=work_dir(spark)))
    d1, d2, d3 = dt.date(2026, 9, 1), dt.date(2026, 9, 2), dt.date(2026, 9, 3)
    first = spark.createDataFrame([(d1, "a", 1), (d2, "b", 2), (d3, "c", 3)], "as_of_date date, k string, v int")
    store.replace_partitions("t", first, "as_of_date", [d1, d2, d3])
    second = spark.createDataFrame([(d3, "c", 30), (d3, "d", 4)], "as_of_date date, k string, v int")
    store.replace_partitions("t", second, "as_of_date", [d2, d3])
    got = _rows(store.read("t").select("as_of_date", "k", "v"))
    assert got == [(d1, "a", 1), (d3, "c", 30), (d3, "d", 4)]
    store.replace_partitions("t", second, "as_of_date", [d2, d3])
    assert _rows(store.read("t").select("as_of_date", "k", "v")) == got


def test_nightly_run_is_idempotent_and_freezes_old_dates(spark, sf0001):
    root = tempfile.mkdtemp(dir=work_dir(spark))
    a = nightly.nightly_snapshot_run(spark, sf0001, as_of=dt.date(2026, 9, 10), store_root=root, raise_on_fail=False)
    store = Store(spark, root)
    old = _rows(store.read(nightly.SNAPSHOT_TABLE).where(F.col("as_of_date") == dt.date(2026, 9, 5)).select("lock_id", "pt"))
    b = nightly.nightly_snapshot_run(spark, sf0001, as_of=dt.date(2026, 9, 11), store_root=root, raise_on_fail=False)
    first = _rows(b)
    frozen = _rows(store.read(nightly.SNAPSHOT_TABLE).where(F.col("as_of_date") == dt.date(2026, 9, 5)).select("lock_id", "pt"))
    assert frozen == old and len(old) > 0
    again = nightly.nightly_snapshot_run(spark, sf0001, as_of=dt.date(2026, 9, 11), store_root=root, raise_on_fail=False)
    assert _rows(again) == first
    grids = {r[0] for r in store.read("ref_pullthrough_forecast").select("as_of_date").distinct().collect()}
    assert grids == {dt.date(2026, 9, 10), dt.date(2026, 9, 11)}
    assert a.count() > 0


def test_macro_refresh_is_idempotent(spark, sf0001):
    root = tempfile.mkdtemp(dir=work_dir(spark))
    one = _rows(nightly.macro_refresh(spark, sf0001, store_root=root))
    two = _rows(nightly.macro_refresh(spark, sf0001, store_root=root))
    assert one == two and len(one) > 0


def test_feed_conformance_counts(spark, odd):
    out = {r.table_name: r for r in nightly.feed_conformance(spark, odd, store_root=tempfile.mkdtemp(dir=work_dir(spark))).collect()}
    assert set(out) == set(nightly.REQUIRED)
    for r in out.values():
        assert r.rows_read >= r.distinct_rows == r.accepted_rows + r.rejected_rows
    assert os.path.isdir(work_dir(spark))


def test_all_empty_dates_and_moved_rows(spark):
    store = Store(spark, tempfile.mkdtemp(dir=work_dir(spark)))
    d1, d2 = dt.date(2026, 9, 1), dt.date(2026, 9, 2)
    rows = spark.createDataFrame([(d1, "a", 1), (d2, "b", 2)], "as_of_date date, k string, v int")
    store.replace_partitions("t", rows, "as_of_date", [d1, d2])
    store.replace_partitions("t", rows.limit(0), "as_of_date", [d1])
    assert _rows(store.read("t").select("k", "v")) == [("b", 2)]
    store.overwrite("u", rows, ["as_of_date"])
    store.overwrite("u", rows.where("k = 'a'").withColumn("as_of_date", F.lit(d2)), ["as_of_date"])
    assert _rows(store.read("u").select("as_of_date", "k", "v")) == [(d2, "a", 1)]


def test_first_batch_without_rows(spark):
    from lockdesk.streaming.jobs import append_new_events
    store = Store(spark, tempfile.mkdtemp(dir=work_dir(spark)))
    rows = spark.createDataFrame([(1, dt.date(2026, 9, 1)), (2, dt.date(2026, 9, 2))], "event_id long, day date")
    for batch in (rows.limit(0), rows, rows):
        append_new_events(store, "e", batch, "day")
    assert sorted(r.event_id for r in store.read("e").collect()) == [1, 2]


def test_inputs_are_found_by_uri(spark, sf0001):
    nightly.require_inputs(spark, f"file://{sf0001}")


def test_rows_are_sorted_by_partition_neither_when_staged_nor_when_stored(spark):
    store = Store(spark, tempfile.mkdtemp(dir=work_dir(spark)))
    days = [dt.date(2026, 9, d) for d in (1, 2, 3)]
    rows = spark.createDataFrame([(d, i) for i in range(3) for d in days], "as_of_date date, v int").coalesce(1)
    staged = store.replace_partitions("t", rows, "as_of_date", days)
    assert not any("as_of_date=" in name for name in staged.inputFiles())
    assert _rows(store.read("t").select("as_of_date", "v")) == _rows(rows)
