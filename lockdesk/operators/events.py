"""Lock life-cycle events: enrichment, relock chains, soft fallout, leakage and prints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import code
from ..functions.timeutil import as_date, ceil_minutes
from ..settings import DEFAULTS, DeskSettings
from ..sources.store import materialize
from .book import PTS


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id (repeated deliveries are identical rows) with codes normalised."""
    return (events.dropDuplicates(["event_id"])
                  .withColumn("event_type", code("event_type"))
                  .withColumn("status_before", code("status_before"))
                  .withColumn("status_after", code("status_after")))


def mark_times(marks: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Every TBA mark with the time it becomes known: the print time, or the close hour of its date."""
    eod = F.to_timestamp(F.date_add(F.col("as_of_date"), 0)) + F.expr(f"INTERVAL {settings.eod_mark_hour_utc} HOURS")
    return marks.select(F.trim("coupon_bucket").alias("coupon_bucket"),
                        F.coalesce(F.col("print_ts"), eod).alias("mark_time"),
                        F.col("print_ts").isNull().alias("is_eod"), "tba_price_pts", "tba_eff_duration")


class MarkCurve:
    """Latest TBA mark at or before any time, as an equi-join on a 15-minute slot.

    Marks are stamped on the 15-minute grid.  Each mark is spread over the slots until the next
    mark of its coupon (a fixed-size reference table, a few hundred thousand slot rows per year
    of marks), so looking a price up for any number of events is one equi-join with no fan-out.
    Times after a coupon's last mark take that mark.  On a tie in time the end-of-day mark wins.
    """

    def __init__(self, marks: DataFrame, settings: DeskSettings = DEFAULTS):
        self.minutes = settings.print_minutes
        m = mark_times(marks, settings).withColumn("slot", ceil_minutes(F.col("mark_time"), self.minutes))
        best = F.struct("mark_time", "is_eod", "tba_price_pts", "tba_eff_duration")
        per_slot = m.groupBy("coupon_bucket", "slot").agg(F.max(best).alias("m"))
        w = Window.partitionBy("coupon_bucket").orderBy("slot")
        step = F.expr(f"INTERVAL {self.minutes} MINUTES")
        nxt = F.lead("slot").over(w)
        iv = per_slot.withColumn("_next", nxt).where(F.col("_next").isNotNull())
        self.dense = iv.select("coupon_bucket", F.explode(F.sequence(F.col("slot"), F.col("_next") - step, step)).alias("slot"),
                               F.col("m.tba_price_pts").alias("_px"))
        self.last = (per_slot.groupBy("coupon_bucket").agg(F.max(F.struct("slot", "m")).alias("_l"))
                     .select("coupon_bucket", F.col("_l.slot").alias("_last_slot"),
                             F.col("_l.m.tba_price_pts").alias("_last_px")))

    def price_at(self, df: DataFrame, coupon: str, ts: str, out: str) -> DataFrame:
        slot = F.timestamp_micros(F.unix_micros(F.col(ts)) - F.pmod(F.unix_micros(F.col(ts)),
                                  F.lit(self.minutes * 60 * 1_000_000).cast("long")))
        d = self.dense.withColumnRenamed("coupon_bucket", "_c").withColumnRenamed("slot", "_s")
        last = self.last.withColumnRenamed("coupon_bucket", "_c2")
        j = (df.withColumn("_slot", slot)
               .join(d, (F.col(coupon) == F.col("_c")) & (F.col("_slot") == F.col("_s")), "left")
               .join(last, F.col(coupon) == F.col("_c2"), "left"))
        px = F.coalesce(F.col("_px"), F.when(F.col("_slot") >= F.col("_last_slot"), F.col("_last_px")))
        return j.withColumn(out, px).drop("_slot", "_c", "_s", "_px", "_c2", "_last_slot", "_last_px")


ENRICHED_COLUMNS = ["event_id", "lock_id", "event_type", "event_ts", "status_before", "status_after",
                    "tba_price_at_event", "price_move_at_event", "margin_give_pts", "renego_cost_usd"]


def enrich_lock_events(events: DataFrame, locks: DataFrame, marks: DataFrame,
                       settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Events with the TBA price at the event and at lock, the market move and the margin give."""
    ev = distinct_events(events)
    hdr = locks.select(F.col("lock_id").alias("_lk"), F.trim("coupon_bucket").alias("_coupon"),
                       F.col("lock_ts").alias("_lock_ts"), code("channel").alias("channel"))
    j = ev.join(hdr, F.col("lock_id") == F.col("_lk"), "left").drop("_lk")
    curve = MarkCurve(marks, settings)
    j = curve.price_at(j, "_coupon", "event_ts", "tba_price_at_event")
    j = curve.price_at(j, "_coupon", "_lock_ts", "_tba_at_lock")
    give = ((F.col("lock_net_after") - F.col("borrower_buy_after"))
            - (F.col("lock_net_before") - F.col("borrower_buy_before"))).cast(PTS)
    return (j.withColumn("price_move_at_event", (F.col("tba_price_at_event") - F.col("_tba_at_lock")).cast(PTS))
             .withColumn("margin_give_pts", give)
             .withColumn("renego_cost_usd", F.when(F.col("event_type") == "renegotiate",
                                                   F.col("upb").cast("double") * give.cast("double") / 100.0)
                         .otherwise(F.lit(0.0)))
             .drop("_coupon", "_lock_ts", "_tba_at_lock"))


SOFT_FALLOUT_COLUMNS = ["event_id", "lock_id", "event_type", "margin_give_pts", "soft_fallout_candidate",
                        "soft_fallout_econ_ind", "soft_fallout_ind"]


def with_concessions(enriched: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Events with two flags: candidate type, and economic soft fallout at the give threshold."""
    econ = F.col("margin_give_pts") <= F.lit(settings.soft_fallout_give_pts)
    return (enriched.withColumn("soft_fallout_candidate", F.col("event_type").isin("renegotiate", "relock"))
                    .withColumn("soft_fallout_econ_ind", F.coalesce(econ, F.lit(False))))


def soft_fallout(enriched: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Concession flags of each event beside the source's own flag."""
    return with_concessions(enriched, settings).select(*SOFT_FALLOUT_COLUMNS)


def leakage_usd(ev: DataFrame) -> Column:
    """Per-event leakage as a positive cost: extension giveaway minus renegotiation cost."""
    give = F.coalesce(F.col("fee_policy_usd").cast("double"), F.lit(0.0)) - F.coalesce(F.col("fee_charged_usd").cast("double"), F.lit(0.0))
    return (F.when(F.col("event_type") == "extend", give).otherwise(F.lit(0.0))
            - F.when(F.col("event_type") == "renegotiate", F.col("renego_cost_usd")).otherwise(F.lit(0.0)))


def lock_desk_leakage(enriched: DataFrame) -> DataFrame:
    """Extension giveaway and renegotiation cost by event month and channel."""
    e = enriched.where(F.col("event_type").isin("extend", "renegotiate"))
    ext = F.col("event_type") == "extend"
    give = F.coalesce(F.col("fee_policy_usd").cast("double"), F.lit(0.0)) - F.coalesce(F.col("fee_charged_usd").cast("double"), F.lit(0.0))
    return (e.groupBy(F.trunc(F.to_date("event_ts"), "month").alias("event_month"), "channel")
             .agg(F.count(F.when(ext, 1)).alias("n_extensions"),
                  F.coalesce(F.sum(F.when(ext, give)), F.lit(0.0)).alias("extension_giveaway_usd"),
                  F.count(F.when(~ext, 1)).alias("n_renegotiations"),
                  F.coalesce(F.sum(F.when(~ext, F.col("renego_cost_usd"))), F.lit(0.0)).alias("renego_cost_usd"))
             .withColumn("total_leakage_usd", F.col("extension_giveaway_usd") - F.col("renego_cost_usd")))


def event_summary(enriched: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Counts by type plus a grand total row, with soft-fallout counts and renegotiation cost."""
    agg = (with_concessions(enriched, settings).rollup("event_type")
            .agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("n_events"),
                 F.count(F.when(F.col("soft_fallout_candidate"), 1)).alias("n_soft_candidate"),
                 F.count(F.when(F.col("soft_fallout_econ_ind"), 1)).alias("n_soft_econ"),
                 F.sum("renego_cost_usd").alias("renego_cost_usd")))
    return agg.select(F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("event_type")).alias("event_type"),
                      "n_events", "n_soft_candidate", "n_soft_econ", "renego_cost_usd")


def _follow(links: DataFrame) -> DataFrame:
    """(lock_id, last, hops, low): where each link of (lock_id, nxt) leads, and the smallest lock on the way.

    Every round doubles the links that a row spans, so rounds grow with the logarithm of the longest
    chain.  Rows that are still under way after as many steps as there are links have met a cycle.
    """
    at = links.select("lock_id", F.col("nxt").alias("last"), F.lit(1).cast("long").alias("hops"), F.col("nxt").alias("low"))
    for _ in range(links.count().bit_length()):
        on = at.select(F.col("lock_id").alias("last"), F.col("last").alias("_last"), F.col("hops").alias("_hops"), F.col("low").alias("_low"))
        at = materialize(at.join(on, "last", "left").select(
            "lock_id", F.coalesce("_last", "last").alias("last"), (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
            F.least("low", "_low").alias("low"), F.col("_last").isNotNull().alias("moved")))
        if at.where("moved").isEmpty():
            break
    return at.select("lock_id", "last", "hops", "low")


def lock_chains(spark: SparkSession, events: DataFrame, locks: DataFrame) -> DataFrame:
    """Root lock of every lock's relock chain, following prior-lock links however many hops.

    The root of a cycle is its smallest lock, and its depth counts each of its links once.
    """
    ev = events.select("event_id", "lock_id", "prior_lock_id", "chain_id").dropDuplicates(["event_id"])
    links = materialize(ev.where(F.col("prior_lock_id").isNotNull() & F.col("lock_id").isNotNull())
                        .groupBy("lock_id").agg(F.min("prior_lock_id").alias("nxt")))
    ends = _follow(links)
    under_way = ends.join(links.select(F.col("lock_id").alias("last")), "last", "left_semi").select("last").distinct()
    on_cycle = materialize(ends.join(under_way.withColumnRenamed("last", "lock_id"), "lock_id").select("lock_id", "low"))
    if not on_cycle.isEmpty():  # follow again, up to the cycles
        ends = _follow(materialize(links.join(on_cycle, "lock_id", "left_anti")))
    cycles = on_cycle.join(on_cycle.groupBy("low").agg(F.count(F.lit(1)).alias("length")), "low").withColumnRenamed("lock_id", "end")
    done = (locks.select("lock_id").distinct().join(ends, "lock_id", "left")
            .select("lock_id", F.coalesce("last", "lock_id").alias("end"), F.coalesce("hops", F.lit(0)).alias("hops"))
            .join(cycles, "end", "left")
            .select("lock_id", F.coalesce("low", "end").alias("root_lock_id"),
                    (F.col("hops") + F.coalesce("length", F.lit(0))).alias("depth")))
    agree = (ev.where(F.col("chain_id").isNotNull()).select("lock_id", "chain_id"))
    res = done.join(agree, "lock_id", "left")
    return (res.groupBy("lock_id", "root_lock_id", "depth")
               .agg(F.when(F.count("chain_id") == 0, F.lit(None).cast("boolean"))
                     .otherwise(F.bool_and(F.coalesce(F.col("chain_id") == F.col("root_lock_id"), F.lit(True))))
                     .alias("chain_id_agrees"))
               .select("lock_id", "root_lock_id", F.col("depth").cast("int").alias("depth"), "chain_id_agrees"))


def assign_prints(events: DataFrame, minutes: int = DEFAULTS.print_minutes) -> DataFrame:
    """Each event's print: the first boundary at or after it is both made and received.

    Works on batch and streaming frames alike (a stateless projection).
    """
    made = ceil_minutes(F.col("event_ts"), minutes)
    pts = ceil_minutes(F.greatest(F.col("event_ts"), F.col("ingested_ts")), minutes)
    return (events.withColumn("event_type", code("event_type"))
                  .withColumn("print_ts", pts)
                  .withColumn("late_arrival_ind", pts > made))


PRINT_COLUMNS = ["event_id", "lock_id", "event_type", "event_ts", "ingested_ts", "print_ts", "late_arrival_ind"]


def late_arrival_triangle(events: DataFrame, as_of, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """How many of each day's events had arrived after 0, 1, ... ``restate_days`` days, as far as that is known.

    ``n_missed`` events came later than any nightly run looks back.  An event received before it was made counts
    as received on its day.
    """
    lags = range(restate_days + 1)
    lag = F.greatest(F.datediff(F.to_date("ingested_ts"), F.to_date("event_ts")), F.lit(0))
    per_day = (distinct_events(events.select("event_id", "event_ts", "ingested_ts", "event_type", "status_before", "status_after", "upb"))
               .groupBy(F.to_date("event_ts").alias("event_date"), "event_type")
               .agg(*[F.count(F.when(lag <= n, 1)).alias(f"n{n}") for n in lags],
                    *[F.sum(F.when(lag <= n, F.col("upb"))).alias(f"u{n}") for n in lags],
                    F.count(F.when(lag > restate_days, 1)).alias("n_missed")))
    cells = F.array(*[F.struct(F.lit(n).alias("lag_days"), F.col(f"n{n}").alias("n_events"),
                               F.coalesce(F.col(f"u{n}"), F.lit(0)).cast("decimal(28,2)").alias("upb_usd")) for n in lags])
    return (per_day.select("event_date", "event_type", F.explode(cells).alias("c"), "n_missed")
            .where(F.date_add("event_date", F.col("c.lag_days")) <= F.lit(as_date(as_of)))
            .select("event_date", "event_type", "c.*", "n_missed"))
