"""Streams give the batch result, survive a restart and never drop late events."""

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from lockdesk.operators import events, intraday
from lockdesk.plans import book
from lockdesk.plans.common import feeds
from lockdesk.sources.store import Store, materialize, work_dir
from lockdesk.streaming import jobs


def _copy_feeds(src, names):
    """A landing folder holding copies of the given feeds (the stream watches it)."""
    d = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    for n in names:
        shutil.copy(os.path.join(src, n + ".parquet"), os.path.join(d, n + ".parquet"))
    return d


def test_prints_stream_equals_batch_and_restarts(spark, sf001):
    root = tempfile.mkdtemp(dir=work_dir(spark))
    store = Store(spark, root)
    ck = os.path.join(root, "ck")
    jobs.assign_prints_stream(spark, sf001, store, ck)
    first = store.read("lock_event_print").count()
    jobs.assign_prints_stream(spark, sf001, store, ck)
    streamed = store.read("lock_event_print").select(*events.PRINT_COLUMNS)
    assert streamed.count() == first
    batch = events.assign_prints(feeds(spark, sf001).lock_events.dropDuplicates(["event_id"])).select(*events.PRINT_COLUMNS)
    assert sorted(tuple(r) for r in streamed.collect()) == sorted(tuple(r) for r in batch.collect())
    assert streamed.where(F.col("late_arrival_ind")).count() > 0


def test_replayed_batch_adds_nothing(spark, sf001):
    root = tempfile.mkdtemp(dir=work_dir(spark))
    store = Store(spark, root)
    ev = events.assign_prints(feeds(spark, sf001).lock_events).withColumn("print_date", F.to_date("print_ts"))
    jobs.append_new_events(store, "p", ev, "print_date")
    n = store.read("p").count()
    jobs.append_new_events(store, "p", ev, "print_date")
    assert store.read("p").count() == n == ev.select("event_id").distinct().count()


def test_lock_now_stream_equals_batch_state(spark, sf001):
    got = jobs.lock_now(spark, sf001)
    import datetime as dt
    from lockdesk.operators import book as ob
    from lockdesk.functions.asof import Periods
    f = feeds(spark, sf001)
    far = dt.date(2030, 1, 1)
    st = ob.lock_states(f.rate_locks, f.lock_status_history, Periods(far, far), open_only=True)
    assert got.count() == st.count()
    assert sorted(tuple(r) for r in got.select("lock_id", "status").collect()) == \
        sorted(tuple(r) for r in st.select("lock_id", "status").collect())


def test_current_state_takes_late_rows_folds_and_replays(spark, sf0001):
    """The newest rows land first; the state is folded between deliveries, and one batch is run again."""
    history = feeds(spark, sf0001).lock_status_history
    cut = F.lit(dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc))
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(dir=work_dir(spark))
    store, ck = Store(spark, root), os.path.join(root, "ck")
    newest = lambda rows: {r.lock_id: r.s.status_ts for r in rows.collect()}
    expected = newest(history.groupBy("lock_id").agg(F.max(F.struct("status_ts")).alias("s")))
    batches = lambda: {r.batch for r in store.read("lock_now_state").select("batch").distinct().collect()}

    for n, part in enumerate((history.where(F.col("status_ts") >= cut), history.where(F.col("status_ts") < cut))):
        part.coalesce(1).write.parquet(os.path.join(landing, f"lock_status_history.parquet{n}"))
        jobs.lock_now_stream(spark, landing, store, ck)
        if n == 0:
            jobs.fold_lock_now(store)
            assert batches() == {jobs.FOLDED}
    assert newest(jobs.current_states(store)) == expected
    assert batches() == {jobs.FOLDED, 1}
    jobs.fold_lock_now(store)
    jobs.lock_now_stream(spark, landing, store, os.path.join(root, "ck-again"))
    assert newest(jobs.current_states(store)) == expected
    jobs.fold_lock_now(store)
    assert store.read("lock_now_state").count() == len(expected)


def test_print_stream_position_equals_batch(spark, sf0001):
    from lockdesk.plans import intraday
    streamed = jobs.intraday_print_stream(spark, sf0001)
    batch = intraday.position_prints(spark, sf0001)
    cols = ["print_ts", "coupon_bucket"]
    assert streamed.count() == batch.count()
    j = streamed.alias("a").join(batch.alias("b"), cols)
    assert j.where(F.abs(F.col("a.ptwlv_usd") - F.col("b.ptwlv_usd")) > 1e-6).count() == 0
    assert j.count() == batch.count()


def test_print_stream_takes_late_history_over_restarts(spark, sf0001):
    """The newest status rows land first and the oldest last, with a restart between deliveries."""
    from lockdesk.plans import intraday
    land = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(dir=work_dir(spark))
    f = feeds(spark, sf0001)
    for name in ("rate_locks", "tba_marks", "hedge_trades", "funded_loans", "lock_events"):
        getattr(f, name).write.parquet(os.path.join(land, name + ".parquet"))
    cut = F.lit("2026-09-11 15:00:00").cast("timestamp")
    history = f.lock_status_history
    target = os.path.join(land, "lock_status_history.parquet")
    history.where(F.col("status_ts") >= cut).write.parquet(target)
    jobs.intraday_print_stream(spark, land, store_root=root)
    history.where(F.col("status_ts") < cut).write.mode("append").parquet(target)
    # The grid is last night's: it is fitted on the whole history here as there.
    streamed = jobs.intraday_print_stream(spark, land, store_root=root)
    again = jobs.intraday_print_stream(spark, land, store_root=root)
    batch = intraday.position_prints(spark, sf0001)

    def rounded(df):
        return sorted((r.print_ts, r.coupon_bucket, *[round(v, 4) for v in r[2:]]) for r in df.collect())
    assert rounded(streamed) == rounded(batch) == rounded(again)


def test_ingest_resumes_from_checkpoint_and_quarantines(spark, odd):
    """Events landing in two deliveries are ingested once each; invalid rows are quarantined."""
    import datetime as dt
    from lockdesk.sources.schemas import schema
    land = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    root = tempfile.mkdtemp(dir=work_dir(spark))
    store = Store(spark, root)
    ev = spark.read.schema(schema("lock_events")).parquet(os.path.join(odd, "lock_events.parquet"))
    # A made-up invalid delivery row: no lock id and an unknown event type.
    values = {f.name: None for f in schema("lock_events").fields}
    values.update(event_id=999_999_999, event_ts=dt.datetime(2026, 9, 11, 15, tzinfo=dt.timezone.utc), event_type="teleport")
    bad = spark.createDataFrame([tuple(values[f.name] for f in schema("lock_events").fields)], schema("lock_events"))
    cut = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    first, second = ev.where(F.col("event_ts") < cut), ev.where(~(F.col("event_ts") < cut) | F.col("event_ts").isNull())
    os.makedirs(os.path.join(land, "lock_events.parquet"))
    first.unionByName(bad).write.mode("append").parquet(os.path.join(land, "lock_events.parquet"))
    f = feeds(spark, odd)
    for name in ("rate_locks", "tba_marks"):
        getattr(f, name).write.parquet(os.path.join(land, name + ".parquet"))
    ck = os.path.join(root, "ck")
    jobs.lock_event_ingest_stream(spark, land, store, ck)
    n1 = store.read("fact_lock_event").count()
    second.write.mode("append").parquet(os.path.join(land, "lock_events.parquet"))
    jobs.lock_event_ingest_stream(spark, land, store, ck)
    jobs.lock_event_ingest_stream(spark, land, store, ck)
    got = store.read("fact_lock_event")
    valid = ev.where(F.col("event_id").isNotNull() & F.col("lock_id").isNotNull() & F.col("event_ts").isNotNull()
                     & F.lower(F.trim("event_type")).isin("lock", "relock", "status", "renegotiate", "extend", "fund",
                                                          "fallout", "sale"))
    assert 0 < n1 < got.count() == valid.select("event_id").distinct().count()
    assert got.count() == got.select("event_id").distinct().count()
    assert store.read("lock_event_quarantine").where(F.col("event_id") == 999_999_999).count() == 1


def test_tape_takes_late_events_and_a_restart(spark, sf001):
    since = dt.datetime(2026, 9, 11, tzinfo=dt.timezone.utc)
    landing, root = tempfile.mkdtemp(prefix="landing-", dir="/tmp"), tempfile.mkdtemp(dir=work_dir(spark))
    ev = feeds(spark, sf001).lock_events
    near = materialize(ev.where(F.col("ingested_ts") > since - dt.timedelta(days=1)))
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    # First what came in by 16:00, then the rest with repeated deliveries, as files of one landing folder.
    near.where(F.col("ingested_ts") <= since + dt.timedelta(hours=16)).write.parquet(f"{landing}/lock_events.parquet")
    early = rows(jobs.lock_tape_flows(spark, landing, since, root))
    assert rows(jobs.lock_tape_flows(spark, landing, since, root)) == early
    near.coalesce(2).write.mode("append").parquet(f"{landing}/lock_events.parquet")
    both = rows(jobs.lock_tape_flows(spark, landing, since, root, max_files_per_trigger=1))
    whole = intraday.lock_tape_flows(intraday.print_flows(events.assign_prints(events.distinct_events(ev))), since)
    assert both == rows(whole) and len(both) > len(early)
