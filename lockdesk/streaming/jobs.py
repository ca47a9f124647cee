"""Restartable streaming jobs: event prints, event ingest, current lock state, intraday position."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codes import EVENT_TYPES, TERMINAL_STATUSES, code
from ..functions.timeutil import ceil_minutes
from ..operators import book, events, intraday, pullthrough
from ..sources.store import Store, fresh_root
from ..sources.tables import Feeds, stream_feed


def _run(query_builder, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "15 minutes")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def append_new_events(store: Store, name: str, batch: DataFrame, part: str) -> None:
    """Append a batch's events whose event_id the table does not hold yet (replay-safe)."""
    b = batch.dropDuplicates(["event_id"])
    if store.exists(name):
        known = store.read(name, b.schema).select("event_id", part)
        days = b.select(part).distinct()
        # Only the partitions of the batch's days are read for the anti-join.
        known = known.join(F.broadcast(days), part, "left_semi")
        b = b.join(known.select("event_id"), "event_id", "left_anti")
    store.append(name, b, [part])


def assign_prints_stream(spark: SparkSession, base: str, store: Store, checkpoint: str,
                         available_now: bool = True, max_files_per_trigger: int | None = None):
    """Stream lock events into the print table, each event once, late ones to a later print."""
    src = stream_feed(spark, base, "lock_events", max_files_per_trigger)
    printed = events.assign_prints(src).select(*events.PRINT_COLUMNS).withColumn("print_date", F.to_date("print_ts"))

    def sink(batch: DataFrame, batch_id: int):
        append_new_events(store, "lock_event_print", batch, "print_date")
    return _run(printed.writeStream.foreachBatch(sink), checkpoint, available_now)


def assign_prints(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Run the print stream over everything available and return the print table."""
    root = store_root or fresh_root(spark, "prints")
    store = Store(spark, root)
    assign_prints_stream(spark, base, store, os.path.join(root, "_checkpoints", "prints"))
    return store.read("lock_event_print").select(*events.PRINT_COLUMNS)


INGEST_COLUMNS = ["event_id", "event_date", "lock_id", "event_type", "ingested_ts", "late_ind", "tba_price_at_event",
                  "price_move_at_event", "margin_give_pts", "renego_cost_usd"]


def lock_event_ingest_stream(spark: SparkSession, base: str, store: Store, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None):
    """Quarantine invalid events, enrich the rest and append them by event date exactly once."""
    f = Feeds(spark, base)
    src = stream_feed(spark, base, "lock_events", max_files_per_trigger)
    valid = (F.col("event_id").isNotNull() & F.col("lock_id").isNotNull() & F.col("event_ts").isNotNull()
             & code("event_type").isin(*EVENT_TYPES))

    def sink(batch: DataFrame, batch_id: int):
        bad = batch.where(~F.coalesce(valid, F.lit(False)))
        # Replaced and not appended: a batch that is run again quarantines its rows once.
        store.replace_partitions("lock_event_quarantine", bad.withColumn("batch_id", F.lit(batch_id)), "batch_id", [batch_id])
        good = batch.where(F.coalesce(valid, F.lit(False)))
        enriched = events.enrich_lock_events(good, f.rate_locks, f.tba_marks)
        printed = events.assign_prints(enriched)
        out = printed.select("event_id", F.to_date("event_ts").alias("event_date"), "lock_id", "event_type",
                             "ingested_ts", F.col("late_arrival_ind").alias("late_ind"), "tba_price_at_event",
                             "price_move_at_event", "margin_give_pts", "renego_cost_usd")
        append_new_events(store, "fact_lock_event", out, "event_date")
    return _run(src.writeStream.foreachBatch(sink), checkpoint, available_now)


def lock_event_ingest(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Ingest every available lock event through the stream and return the event fact."""
    root = store_root or fresh_root(spark, "ingest")
    store = Store(spark, root)
    lock_event_ingest_stream(spark, base, store, os.path.join(root, "_checkpoints", "ingest"))
    return store.read("fact_lock_event").select(*INGEST_COLUMNS)


STATE_BUCKETS = 64
# Batch number of the rows that a fold has put together; the stream counts its batches from 0.
FOLDED = -1


def lock_now_stream(spark: SparkSession, base: str, store: Store, checkpoint: str,
                    available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep the newest status row of each lock, batch by batch.

    A batch writes one row for each of its own locks and neither reads nor rewrites the others, so its cost follows
    its size and not the book's.  ``current_states`` takes the newest row over all batches; terminal rows stay as
    tombstones, so an older late row can't revive a dead lock.  A batch that is run again replaces its own rows.
    """
    rows = book.history_rows(stream_feed(spark, base, "lock_status_history", max_files_per_trigger))

    def sink(batch: DataFrame, batch_id: int):
        newest = batch.groupBy("lock_id").agg(F.max(book.history_rank(batch)).alias("s"))
        store.replace_partitions("lock_now_state", newest.withColumn("batch", F.lit(batch_id)), "batch", [batch_id])
    return _run(rows.writeStream.foreachBatch(sink), checkpoint, available_now)


def current_states(store: Store) -> DataFrame:
    """The newest status row ``s`` of each lock over all batches."""
    return store.read("lock_now_state").groupBy("lock_id").agg(F.max("s").alias("s"))


def fold_lock_now(store: Store) -> None:
    """Nightly: put the rows of all batches so far together, one for each lock.

    The folded rows are written before the batches are cleared.  A lock that has both meanwhile, or after a failure,
    still has the same newest row, and so it does if a cleared batch is run again.
    """
    state = store.read("lock_now_state")
    batches = [r[0] for r in state.select("batch").distinct().collect()]
    newest = state.where(F.col("batch").isin(batches)).groupBy("lock_id").agg(F.max("s").alias("s"))
    store.replace_partitions("lock_now_state", newest.withColumn("batch", F.lit(FOLDED)), "batch", sorted({FOLDED, *batches}))


def score_lock_now(f: Feeds, state: DataFrame, grid: DataFrame) -> DataFrame:
    """Current state of open and funded locks, with header fallbacks, scored on the grid."""
    hdr = book.lock_headers(f.rate_locks)
    s = state.select("lock_id", "s.*")
    j = hdr.join(s, "lock_id", "left")
    st = (j.select("lock_id", F.coalesce(F.col("status"), F.col("header_status")).alias("status"), "status_ts",
                   F.coalesce(F.col("upb"), F.col("original_upb")).alias("upb"), "net_price_current",
                   F.coalesce(F.col("lock_net_price"), F.col("header_lock_net_price")).alias("lock_net_price"),
                   F.coalesce(F.col("borrower_buy_price"), F.col("header_borrower_buy_price")).alias("borrower_buy_price"),
                   "channel", "purpose", "product")
            .where(~F.col("status").isin(*TERMINAL_STATUSES)))
    scored = pullthrough.pt_score(book.with_price_move(st).withColumnRenamed("itm_bucket", "rate_itm_bucket"), grid,
                                  keep=True)
    return book.risk_measures(scored).select("lock_id", "status", "status_ts", "upb", "pt", "pt_source",
                                             "pt_weighted_upb", "econ_usd")


def lock_now(spark: SparkSession, base: str, grid_day=dt.date(2026, 9, 10), store_root: str | None = None) -> DataFrame:
    """Run the status stream into the current-state table and score it on last night's grid."""
    root = store_root or fresh_root(spark, "lock_now")
    store = Store(spark, root)
    f = Feeds(spark, base)
    lock_now_stream(spark, base, store, os.path.join(root, "_checkpoints", "lock_now"))
    grid = pullthrough.fit_grid(f.rate_locks, f.lock_status_history, f.funded_loans, grid_day)
    return score_lock_now(f, current_states(store), grid)


def intraday_print_stream(spark: SparkSession, base: str, day=dt.date(2026, 9, 11), grid_day=dt.date(2026, 9, 10),
                          store_root: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None, buckets: int = STATE_BUCKETS) -> DataFrame:
    """Events to prints, status rows to a current state per lock, and position per print from that state.

    The state holds each lock's newest row at the first print and at each later print where it
    changed, so its size follows the book and not its history, and an older row that comes late
    can't revive a dead lock.  A batch reads and rewrites the buckets of its locks only: their
    state and their share of each print's sums.  Every write replaces whole buckets or prints, so
    a batch that is run again after a failure gives the same rows.
    """
    from ..plans.intraday import print_periods
    root = store_root or fresh_root(spark, "intraday")
    store = Store(spark, root)
    f = Feeds(spark, base)
    prints = print_periods(day)
    grid = pullthrough.fit_grid(f.rate_locks, f.lock_status_history, f.funded_loans, grid_day).persist()
    assign_prints_stream(spark, base, store, os.path.join(root, "_checkpoints", "prints"), available_now,
                         max_files_per_trigger)
    rows = book.history_rows(stream_feed(spark, base, "lock_status_history", max_files_per_trigger))
    bucket = F.pmod(F.xxhash64("lock_id"), F.lit(buckets)).cast("int").alias("bucket")
    hedge = intraday.hedge_at_prints(f.hedge_trades, f.tba_marks, prints)

    def sink(batch: DataFrame, batch_id: int):
        new = batch.where(F.col("lock_id").isNotNull() & (F.col("status_ts") <= prints.lit(prints.end)))
        changed = new.select(bucket)
        if batch_id == 0:  # locks without any status row count as well
            changed = changed.union(f.rate_locks.select(bucket))
        touched = [r[0] for r in changed.where("bucket is not null").distinct().collect()]
        if not touched and batch_id > 0:
            return
        touched = touched or [0]  # an empty first batch still makes the tables
        if store.exists("lock_print_state"):
            new = new.unionByName(store.read("lock_print_state").where(F.col("bucket").isin(touched)).select(new.columns))
        slot = F.greatest(ceil_minutes(F.col("status_ts"), prints.minutes), prints.lit(prints.start))
        state = new.groupBy("lock_id", slot.alias("slot")).agg(F.max(book.history_rank(new)).alias("s"))
        state = store.replace_partitions("lock_print_state", state.select("lock_id", "s.*", bucket), "bucket", touched)
        locks = f.rate_locks.withColumn("bucket", bucket).where(F.col("bucket").isin(touched))
        books = intraday.print_books(locks, state, grid, prints).withColumn("bucket", bucket)
        store.replace_partitions("print_sums", intraday.pipeline_at_prints(books, "bucket"), "bucket", touched)
        sums = store.read("print_sums").groupBy("print_ts", "coupon_bucket").agg(
            *[F.sum(c).alias(c) for c in intraday.PIPELINE_SUMS])
        store.replace_partitions("position_15m", intraday.with_hedge(sums, hedge), "print_ts", prints.values())
    _run(rows.writeStream.foreachBatch(sink), os.path.join(root, "_checkpoints", "status"), available_now)
    return store.read("position_15m").select(*intraday.PRINT_POSITION_COLUMNS)


def lock_tape_stream(spark: SparkSession, base: str, store: Store, checkpoint: str, since, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Stream lock events into flows per print.

    Each event is stored once, at its print; then the flows of the batch's print days are summed from the stored
    events.  A late event thus changes its later print, and a batch that is run again changes nothing.
    """
    from ..plans.intraday import made_or_received_since
    src = stream_feed(spark, base, "lock_events", max_files_per_trigger).where(made_or_received_since(since))
    printed = events.assign_prints(src).select("event_id", "event_type", "upb", "print_ts", F.to_date("print_ts").alias("print_date"))

    def sink(batch: DataFrame, batch_id: int):
        append_new_events(store, "lock_tape_event", batch, "print_date")
        days = [r[0] for r in batch.select("print_date").distinct().collect()]
        stored = store.read("lock_tape_event", batch.schema).where(F.col("print_date").isin(days))
        flows = intraday.print_flows(stored).withColumn("print_date", F.to_date("print_ts"))
        store.replace_partitions("lock_tape_15m", flows, "print_date", days)
    return _run(printed.writeStream.foreachBatch(sink), checkpoint, available_now)


def lock_tape_flows(spark: SparkSession, base: str, since=dt.datetime(2026, 9, 11, tzinfo=dt.timezone.utc),
                    store_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """New locks, fallouts, fundings and renegotiations per print with running totals, from the event stream."""
    root = store_root or fresh_root(spark, "tape_flows")
    store = Store(spark, root)
    lock_tape_stream(spark, base, store, os.path.join(root, "_checkpoints", "tape"), since, max_files_per_trigger=max_files_per_trigger)
    return intraday.lock_tape_flows(store.read("lock_tape_15m"), since)
