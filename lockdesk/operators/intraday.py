"""Intraday desk: 15-minute position prints, flow tape, watch grades, proposals and checks.

Pull-through is never refit intraday: every print is scored with last night's grid.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.asof import Periods, latest_on_periods
from ..functions.codes import OPEN_STATUSES, side_sign
from ..functions.ratios import safe_div, zero_if_null
from ..functions.timeutil import as_date, as_ts, ceil_minutes
from ..settings import DEFAULTS, DeskSettings
from . import book, pullthrough
from .attribution import COMPONENTS, lock_bridge, lock_transitions
from .events import leakage_usd
from .position import hedge_trades_clean


def print_books(locks, history, grid, prints: Periods, settings: DeskSettings = DEFAULTS, as_runs: bool = False) -> DataFrame:
    """Scored lock book at every print (state visible at the print time).

    With ``as_runs`` a lock has one row for each of its states, and not one for each print.
    """
    st = book.with_price_move(book.lock_states(locks, history, prints, open_only=True, name="print_ts", as_runs=as_runs))
    scored = pullthrough.pt_score(st.withColumnRenamed("itm_bucket", "rate_itm_bucket"), grid, settings,
                                  keep=True).withColumnRenamed("rate_itm_bucket", "itm_bucket")
    return book.risk_measures(scored, settings)


def intraday_marks(marks: DataFrame, prints: Periods) -> DataFrame:
    """Latest intraday mark per coupon at or before each print, within the print's day."""
    day = prints.start.date()
    m = (marks.where(F.col("print_ts").isNotNull() & (F.col("as_of_date") == F.lit(day)))
              .select(F.trim("coupon_bucket").alias("coupon_bucket"), "print_ts", "tba_price_pts", "tba_eff_duration"))
    best = F.struct("print_ts", "tba_price_pts", "tba_eff_duration")
    return (latest_on_periods(m, ["coupon_bucket"], ceil_minutes(F.col("print_ts"), prints.minutes), best, prints,
                              "at_print")
            .select("coupon_bucket", F.col("at_print").alias("print_ts"), F.col("_best.tba_price_pts").alias("mark_pts"),
                    F.col("_best.tba_eff_duration").alias("duration")))


def hedge_at_prints(trades: DataFrame, marks: DataFrame, prints: Periods) -> DataFrame:
    """Short and DV01 per print and coupon from lots open at the print."""
    t = hedge_trades_clean(trades)
    step = F.expr(f"INTERVAL {prints.minutes} MINUTES")
    lo = F.greatest(ceil_minutes(F.col("trade_ts"), prints.minutes), prints.lit(prints.start))
    hi = F.least(F.coalesce(ceil_minutes(F.col("pairoff_ts"), prints.minutes) - step, prints.lit(prints.end)),
                 prints.lit(prints.end))
    lots = t.where(lo <= hi).withColumn("print_ts", F.explode(F.sequence(lo, hi, step)))
    m = intraday_marks(marks, prints)
    j = lots.join(m, ["coupon_bucket", "print_ts"], "left")
    signed = side_sign(F.col("side")) * F.col("notional").cast("double")
    return (j.groupBy("print_ts", "coupon_bucket")
             .agg(F.sum(signed).alias("hedge_short_usd"),
                  F.sum(signed * F.coalesce(F.col("duration").cast("double"), F.lit(0.0)) / 10000.0).alias("hedge_dv01_usd")))


PRINT_POSITION_COLUMNS = ["print_ts", "coupon_bucket", "ptwlv_usd", "hfs_upb_usd", "econ_usd", "pipeline_mtm_usd",
                          "pipeline_dv01_usd", "hedge_short_usd", "hedge_dv01_usd"]


PIPELINE_SUMS = ["ptwlv_usd", "hfs_upb_usd", "econ_usd", "pipeline_mtm_usd", "pipeline_dv01_usd"]


def runs_at_prints(runs: DataFrame, prints: Periods, sums: list[str], *keys: str) -> DataFrame:
    """Sums per print and ``keys`` of rows that hold from ``run_from`` to ``run_to``.

    Rows are added up per run first.  A day has a few hundred runs, so spreading them over prints costs the
    same whatever the size of the book.
    """
    per_run = runs.groupBy("run_from", "run_to", *keys).agg(*[F.sum(c).alias(c) for c in sums])
    spread = per_run.withColumn("print_ts", F.explode(prints.sequence(F.col("run_from"), F.col("run_to"))))
    return spread.groupBy("print_ts", *keys).agg(*[F.sum(c).alias(c) for c in sums])


def pipeline_from_runs(runs: DataFrame, prints: Periods, *keys: str) -> DataFrame:
    """``pipeline_at_prints`` of a book that has one row for each state of a lock."""
    is_open, zero = F.col("status").isin(*OPEN_STATUSES), F.lit(0.0)
    measures = runs.select("run_from", "run_to", "coupon_bucket", *keys, *[
        F.coalesce(v, zero).alias(c) for c, v in {
            "ptwlv_usd": F.when(is_open, F.col("pt_weighted_upb")),
            "hfs_upb_usd": F.when(F.col("status") == "funded", F.col("upb").cast("double")),
            "econ_usd": F.col("econ_usd"), "pipeline_mtm_usd": F.col("pipeline_mtm_usd"),
            "pipeline_dv01_usd": F.col("pipeline_dv01_usd")}.items()])
    return runs_at_prints(measures, prints, PIPELINE_SUMS, "coupon_bucket", *keys)


def pipeline_at_prints(books: DataFrame, *keys: str) -> DataFrame:
    """The book's sums per print and coupon, and per any further ``keys``."""
    is_open = F.col("status").isin(*OPEN_STATUSES)

    def s(c, cond=None):
        v = F.col(c).cast("double")
        return F.coalesce(F.sum(v if cond is None else F.when(cond, v)), F.lit(0.0))
    return books.groupBy("print_ts", "coupon_bucket", *keys).agg(
        s("pt_weighted_upb", is_open).alias("ptwlv_usd"), s("upb", F.col("status") == "funded").alias("hfs_upb_usd"),
        s("econ_usd").alias("econ_usd"), s("pipeline_mtm_usd").alias("pipeline_mtm_usd"),
        s("pipeline_dv01_usd").alias("pipeline_dv01_usd"))


def with_hedge(pipeline: DataFrame, hedge: DataFrame) -> DataFrame:
    """Pipeline and hedge per print and coupon; a side missing at a print counts 0."""
    j = pipeline.join(hedge, ["print_ts", "coupon_bucket"], "full_outer")
    return j.select("print_ts", "coupon_bucket", *[zero_if_null(c).alias(c) for c in PRINT_POSITION_COLUMNS[2:]])


def position_prints(books: DataFrame, hedge: DataFrame) -> DataFrame:
    """Pipeline and hedge per print and coupon from the scored books."""
    return with_hedge(pipeline_at_prints(books), hedge)


FLOWS = ["new_locks", "new_lock_upb", "fallouts", "fallout_upb", "fundings", "funding_upb", "renegotiations"]


def print_flows(printed: DataFrame) -> DataFrame:
    """New locks, fallouts, fundings and renegotiations per print."""
    t = F.col("event_type")
    upb = F.col("upb").cast("double")
    kinds = {"new_lock": t.isin("lock", "relock"), "fallout": t == "fallout", "funding": t == "fund",
             "renegotiation": t == "renegotiate"}
    return (printed.where(t.isin("lock", "relock", "fallout", "fund", "renegotiate")).groupBy("print_ts")
          .agg(F.count(F.when(kinds["new_lock"], 1)).alias("new_locks"),
               F.coalesce(F.sum(F.when(kinds["new_lock"], upb)), F.lit(0.0)).alias("new_lock_upb"),
               F.count(F.when(kinds["fallout"], 1)).alias("fallouts"),
               F.coalesce(F.sum(F.when(kinds["fallout"], upb)), F.lit(0.0)).alias("fallout_upb"),
               F.count(F.when(kinds["funding"], 1)).alias("fundings"),
               F.coalesce(F.sum(F.when(kinds["funding"], upb)), F.lit(0.0)).alias("funding_upb"),
               F.count(F.when(kinds["renegotiation"], 1)).alias("renegotiations")))


def lock_tape_flows(flows: DataFrame, since) -> DataFrame:
    """The flows of prints in (since, since + 1 day] with running totals from ``since``."""
    s = as_ts(since)
    g = flows.where((F.col("print_ts") > F.lit(s)) & (F.col("print_ts") <= F.lit(s + dt.timedelta(days=1))))
    # At most one row per print of one day: a single ordered window is small.
    w = Window.orderBy("print_ts").rowsBetween(Window.unboundedPreceding, 0)
    return g.select("print_ts", *FLOWS, *[F.sum(c).over(w).alias("cum_" + c) for c in FLOWS])


def leakage_run_rate(printed_enriched: DataFrame, day, budget_usd: float = 50_000.0) -> DataFrame:
    """Cumulative leakage through the day per print against a pro-rated daily budget."""
    d = as_date(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    e = printed_enriched.where(F.col("event_type").isin("extend", "renegotiate")
                               & (F.col("print_ts") > F.lit(start)) & (F.col("print_ts") <= F.lit(start + dt.timedelta(days=1))))
    g = e.groupBy("print_ts").agg(F.sum(leakage_usd(e)).alias("leakage_usd"))
    # One row per print of one day.
    w = Window.orderBy("print_ts").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (F.unix_seconds("print_ts") - F.lit(int(start.timestamp()))).cast("double") / 60.0
    return (g.withColumn("cum_leakage_usd", F.sum("leakage_usd").over(w))
             .withColumn("budget_to_date", F.lit(budget_usd) * minutes / 1440.0)
             .withColumn("over_budget", F.col("cum_leakage_usd") > F.col("budget_to_date")))


def live_pt_overlay(resolutions: DataFrame, sod: DataFrame, min_n: int = 20) -> DataFrame:
    """Today's realized fund rate per (channel, purpose, product) against the start-of-day PT.

    ``resolutions`` are the day's fund/fallout events with the lock header cell; ``sod`` the
    open-status snapshot rows of the previous day.  The overlay applies only with ``min_n``
    resolutions; the grid itself is never changed.
    """
    keys = ["channel", "purpose", "product"]
    r = resolutions.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_resolved"),
                                       F.count(F.when(F.col("event_type") == "fund", 1)).alias("_funds"))
    s = (sod.groupBy(*keys).agg(safe_div(F.sum("pt_weighted_upb"), F.sum(F.col("upb").cast("double"))).alias("sod_pt"))
            .select(*[F.col(k).alias("_" + k) for k in keys], "sod_pt"))
    j = r.join(s, [F.col(k).eqNullSafe(F.col("_" + k)) for k in keys], "left")
    run = safe_div(F.col("_funds"), F.col("n_resolved"))
    overlay = F.when(F.col("n_resolved") >= min_n, run)
    return j.select(*keys, "n_resolved", run.alias("run_rate"), "sod_pt", overlay.alias("overlay_pt"),
                    overlay.isNotNull().alias("applied"))


def warehouse_headroom(balances_day: DataFrame, due: DataFrame) -> DataFrame:
    """Available line per facility against clear-to-close UPB due in the window."""
    d = due.groupBy("facility").agg(F.count(F.lit(1)).alias("due_n"), F.sum(F.col("upb").cast("double")).alias("due_upb"))
    b = balances_day.select("facility", F.col("available_usd").cast("double").alias("available_usd"))
    j = b.join(d, "facility", "full_outer")
    due_upb = F.coalesce(F.col("due_upb"), F.lit(0.0))
    head = F.col("available_usd") - due_upb
    return j.select("facility", "available_usd", F.coalesce(F.col("due_n"), F.lit(0)).cast("long").alias("due_n"),
                    due_upb.alias("due_upb"), head.alias("headroom_usd"), (head < 0).alias("short_ind"))


def what_if_coverage(pbc_day: DataFrame, candidates: DataFrame, durations: DataFrame) -> DataFrame:
    """Coverage and net DV01 per coupon after adding candidate trades (coupon, side, notional)."""
    c = (candidates.join(durations, "coupon_bucket", "left")
                   .withColumn("_signed", side_sign(F.upper(F.trim("side"))) * F.col("notional").cast("double"))
                   .groupBy("coupon_bucket")
                   .agg(F.sum("_signed").alias("_add_short"),
                        F.sum(F.col("_signed") * F.coalesce(F.col("duration").cast("double"), F.lit(0.0)) / 10000.0).alias("_add_dv01")))
    j = pbc_day.join(c, "coupon_bucket", "full_outer")
    z = zero_if_null
    short_after = z("hedge_short_usd") + z("_add_short")
    dv01_after = z("hedge_dv01_usd") + z("_add_dv01")
    hedgeable = z("ptwlv_usd") + z("hfs_upb_usd")
    return j.select("coupon_bucket", short_after.alias("hedge_short_after"), dv01_after.alias("hedge_dv01_after"),
                    safe_div(z("hedge_short_usd"), hedgeable).alias("pt_coverage_before"),
                    safe_div(short_after, hedgeable).alias("pt_coverage_after"),
                    safe_div(z("pipeline_dv01_usd") - dv01_after, z("pipeline_dv01_usd")).alias("net_dv01_pct_after"))


def propose_rebalance(positions: DataFrame, lot_size: float = 1_000_000.0, max_ticket: float = 25_000_000.0,
                      keys: tuple[str, ...] = ("coupon_bucket",)) -> DataFrame:
    """Sell or pair off whole lots per position row toward the hedgeable amount; never auto-executed."""
    gap = F.col("ptwlv_usd") + F.col("hfs_upb_usd") - F.col("hedge_short_usd")
    lots = F.round(gap / F.lit(lot_size), 0)
    p = positions.select(*keys, gap.alias("gap_usd"), lots.alias("_lots")).where(F.col("_lots") != 0)
    return p.select(*keys, "gap_usd",
                    F.when(F.col("_lots") > 0, "SELL").otherwise("PAIR_OFF").alias("action"),
                    F.least(F.abs(F.col("_lots")) * F.lit(lot_size), F.lit(max_ticket)).alias("size_usd"),
                    F.lit(False).alias("auto_execute"))


def hedge_value_at_prints(trades: DataFrame, marks: DataFrame, times: list[dt.datetime]) -> DataFrame:
    """(print_ts, hedge_value_usd): what the day's hedges have earned by each time, in marks or in cash.

    A lot counts from its trade on, at the latest mark, and once paired off at the price of that.  Lots paired
    off before the first time are left out, as they earn nothing more.  A lot without a mark counts 0.
    """
    spark, first = trades.sparkSession, min(times)
    at = F.broadcast(spark.createDataFrame([(t,) for t in times], "print_ts timestamp"))
    m = marks.select(F.trim("coupon_bucket").alias("coupon_bucket"), "tba_price_pts", F.coalesce(
        "print_ts", F.to_timestamp("as_of_date") + F.expr(f"INTERVAL {DEFAULTS.eod_mark_hour_utc} HOURS")).alias("mark_ts"))
    m = m.where((F.col("mark_ts") <= F.lit(max(times))) & (F.col("mark_ts") > F.lit(first - dt.timedelta(days=14))))
    known = (m.join(at, F.col("mark_ts") <= F.col("print_ts")).groupBy("print_ts", "coupon_bucket")
              .agg(F.max(F.struct("mark_ts", "tba_price_pts"))["tba_price_pts"].alias("mark_pts")))
    t = hedge_trades_clean(trades).where(F.col("pairoff_ts").isNull() | (F.col("pairoff_ts") > F.lit(first)))
    lots = t.join(at, F.col("trade_ts") <= F.col("print_ts")).join(F.broadcast(known), ["print_ts", "coupon_bucket"], "left")
    price = F.when(F.col("pairoff_ts") <= F.col("print_ts"), F.col("pairoff_price_pts")).otherwise(F.col("mark_pts"))
    earned = side_sign(F.col("side")) * F.col("notional").cast("double") * (F.col("price_pts") - price).cast("double") / 100.0
    value = lots.groupBy("print_ts").agg(F.sum(F.coalesce(earned, F.lit(0.0))).alias("v"))
    return at.join(value, "print_ts", "left").select("print_ts", F.coalesce("v", F.lit(0.0)).alias("hedge_value_usd"))


def rate_sheet_exposure(books: DataFrame, marks_at_prints: DataFrame, sod_marks: DataFrame,
                        increment_pts: float = 0.125) -> DataFrame:
    """Margin at risk on ATM and OTM open locks once TBA rallies a full rate-sheet increment.

    A rally lets borrowers who are at or out of the money renegotiate; the rate sheet moves by
    at most one increment per print, so the exposure per print is capped at one increment.
    """
    m = (marks_at_prints.join(sod_marks.select("coupon_bucket", F.col("tba_price_pts").alias("_sod_px")), "coupon_bucket", "left")
         .withColumn("tba_move_pts", (F.col("mark_pts") - F.col("_sod_px")).cast("double"))
         .withColumn("sheet_increments", F.least(F.floor(F.greatest(F.col("tba_move_pts"), F.lit(0.0)) / F.lit(increment_pts)),
                                                 F.lit(1)).cast("int")))
    b = books.where(F.col("status").isin(*OPEN_STATUSES) & F.col("itm_bucket").isin("atm", "otm"))
    g = b.groupBy("print_ts", "coupon_bucket").agg(F.count(F.lit(1)).alias("n_locks"),
                                                   F.sum(F.col("upb").cast("double")).alias("exposed_upb"),
                                                   F.sum("pt_weighted_upb").alias("exposed_ptwlv"))
    j = g.join(m.select("print_ts", "coupon_bucket", "tba_move_pts", "sheet_increments"), ["print_ts", "coupon_bucket"], "left")
    return j.withColumn("margin_at_risk_usd", F.col("exposed_ptwlv") * F.lit(increment_pts)
                        * F.coalesce(F.col("sheet_increments"), F.lit(0)) / 100.0)


def watch_prints(positions: DataFrame, marks_at_prints: DataFrame, printed: DataFrame,
                 settings: DeskSettings = DEFAULTS, jump_pts: float = 0.25, late_share: float = 0.05) -> DataFrame:
    """Grade each print OK, WARN or FAIL with trigger codes; provisional when late volume is material.

    FAIL: net DV01 share beyond the limit.  WARN: PT coverage outside the band or a TBA move of
    at least ``jump_pts`` since the previous print on any coupon.  Provisional: late-arriving
    event UPB at the print of at least ``late_share`` of the hedgeable amount.
    """
    tot = positions.groupBy("print_ts").agg(*[F.sum(c).alias(c) for c in PRINT_POSITION_COLUMNS[2:]])
    tot = (tot.withColumn("pt_coverage", safe_div(F.col("hedge_short_usd"), F.col("ptwlv_usd") + F.col("hfs_upb_usd")))
              .withColumn("net_dv01_pct", safe_div(F.col("pipeline_dv01_usd") - F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd"))))
    wc = Window.partitionBy("coupon_bucket").orderBy("print_ts")
    jumps = (marks_at_prints.withColumn("_d", F.abs(F.col("mark_pts") - F.lag("mark_pts").over(wc)).cast("double"))
             .groupBy("print_ts").agg(F.max("_d").alias("max_tba_move_pts")))
    late = (printed.where(F.col("late_arrival_ind")).groupBy("print_ts")
                   .agg(F.sum(F.col("upb").cast("double")).alias("late_upb")))
    j = tot.join(jumps, "print_ts", "left").join(late, "print_ts", "left")
    band = F.coalesce((F.col("pt_coverage") >= settings.coverage_low) & (F.col("pt_coverage") <= settings.coverage_high), F.lit(False))
    limit = F.coalesce(F.abs(F.col("net_dv01_pct")) <= settings.net_dv01_limit, F.lit(False))
    jump = F.coalesce(F.col("max_tba_move_pts") >= jump_pts, F.lit(False))
    triggers = F.array_compact(F.array(F.when(~band, F.lit("PT_COVERAGE_BAND")), F.when(~limit, F.lit("NET_DV01_LIMIT")),
                                       F.when(jump, F.lit("TBA_JUMP"))))
    status = F.when(~limit, "FAIL").when(~band | jump, "WARN").otherwise("OK")
    prov = F.coalesce(safe_div(F.col("late_upb"), F.col("ptwlv_usd") + F.col("hfs_upb_usd")) >= late_share, F.lit(False))
    return j.select("print_ts", "pt_coverage", "net_dv01_pct", "max_tba_move_pts",
                    F.coalesce(F.col("late_upb"), F.lit(0.0)).alias("late_upb"), status.alias("status"),
                    triggers.alias("triggers"), prov.alias("provisional"))


def print_attribution(books: DataFrame, funded: DataFrame, hedge_value: DataFrame, dirty_share: float = 0.10,
                      prints: Periods | None = None) -> DataFrame:
    """Waterfall since the last print and since start of day, per print.

    The bridge runs on per-lock books keyed by print.  The earliest book is the one at start of
    day: it opens the series and gets no row of its own.  ``hedge_value`` is what hedges have earned by each
    print; its change is the print's hedge P&L, and net P&L is that and the book's.  A print is dirty when the residual
    (excluding loans that funded out, a known non-market move) exceeds ``dirty_share`` of the
    absolute change.  With ``prints``, the books have one row for each state of a lock.
    """
    when = ["run_from", "run_to"] if prints else ["print_ts"]
    snaps = books.select(*when, "lock_id", "loan_id", "status", "channel", "upb", "pt", "price_now_pts",
                         "borrower_buy_price", "lock_net_price")
    # A day has a few hundred runs, so their prints are quickly listed.
    seen = snaps.select(*when).distinct().select(
        F.explode(prints.sequence(F.col("run_from"), F.col("run_to"))).alias("print_ts")).distinct() if prints else None
    bridge = lock_bridge(lock_transitions(snaps, funded, "print_ts", seen), "print_ts")
    cols = ["d_econ", *COMPONENTS, "pnl_residual", "residual_funded_out"]
    p = bridge.groupBy("print_ts").agg(*[F.sum(c).alias(c) for c in cols])
    if prints:  # prints at which no lock changed
        p = seen.join(p, "print_ts", "left").na.fill(0.0, cols)
    first = p.agg(F.min("print_ts").alias("_first"))
    value = F.coalesce("hedge_value_usd", F.lit(0.0))
    p = (p.join(hedge_value, "print_ts", "left")
          .withColumn("hedge_pnl_usd", value - F.lag(value).over(Window.orderBy("print_ts")))
          .withColumn("net_pnl_usd", F.col("d_econ") + F.col("hedge_pnl_usd")).drop("hedge_value_usd"))
    cols += ["hedge_pnl_usd", "net_pnl_usd"]
    p = p.join(F.broadcast(first), F.col("print_ts") > F.col("_first")).drop("_first")
    # One row per print of one day.
    w = Window.orderBy("print_ts").rowsBetween(Window.unboundedPreceding, 0)
    out = p.select("*", *[F.sum(c).over(w).alias("sod_" + c) for c in cols])
    core = F.abs(F.col("pnl_residual") - F.col("residual_funded_out"))
    return out.withColumn("dirty", core > F.lit(dirty_share) * F.abs(F.col("d_econ")))


def decision_records(watch: DataFrame, attribution: DataFrame, proposals: DataFrame, positions: DataFrame,
                     sod_ts: dt.datetime, blocked: bool = False) -> DataFrame:
    """One JSON decision record per print: times, status, position, attribution, triggers, proposals.

    Recommendations are advisory only: every one carries ``auto_execute`` false, and a dirty
    print freezes proposals that would not restore a limit.  ``blocked`` (the last reconciliation
    missed) leaves no proposals at all.  The same inputs give the same records.
    """
    tot = positions.groupBy("print_ts").agg(*[F.sum(c).alias(c) for c in PRINT_POSITION_COLUMNS[2:]])
    recs = (proposals.groupBy("print_ts")
                     .agg(F.sort_array(F.collect_list(F.struct("coupon_bucket", "action", "size_usd", "gap_usd",
                                                               "auto_execute"))).alias("recommendations")))
    moves = ["d_econ", *COMPONENTS, "pnl_residual", "hedge_pnl_usd", "net_pnl_usd"]
    a = attribution.select("print_ts", F.struct(*moves, "dirty").alias("since_last_print"),
                           F.struct(*[F.col("sod_" + c).alias(c) for c in moves]).alias("since_start_of_day"), "dirty")
    j = watch.join(tot, "print_ts", "left").join(a, "print_ts", "left").join(recs, "print_ts", "left")
    frozen = F.lit(blocked) | (F.coalesce(F.col("dirty"), F.lit(False)) & (F.col("status") != "FAIL"))
    none = F.array().cast(recs.schema["recommendations"].dataType)
    record = F.struct(
        F.col("print_ts"), F.lit(sod_ts).alias("sod_ts"), F.col("status"), F.col("provisional"),
        F.struct(*[F.col(c) for c in PRINT_POSITION_COLUMNS[2:]], "pt_coverage", "net_dv01_pct").alias("position"),
        F.struct("since_last_print", "since_start_of_day").alias("attribution"), F.col("triggers"),
        F.when(frozen, none).otherwise(F.coalesce(F.col("recommendations"), none)).alias("recommendations"),
        F.lit(blocked).alias("proposals_blocked"), F.lit(False).alias("auto_execute"))
    return j.select("print_ts", "status", F.to_json(record).alias("decision_json"))


def reconcile_intraday(print_attr: DataFrame, daily_attr: DataFrame, daily_on_prints_grid: DataFrame, day,
                       tolerance_usd: float = 1.0, tolerance_share: float = 0.001) -> DataFrame:
    """The prints' summed change in econ against the daily waterfall's; a miss blocks proposals.

    ``print_attr`` runs from start of day through midnight.  The nightly run scores the day on a newer grid than
    the prints had.  What that changes is known, from the same day scored on the prints' grid, and stands in
    ``grid_effect_usd``.  What remains may be ``tolerance_usd`` or ``tolerance_share`` of the day's change.  A
    day without prints or without a daily row is a miss.
    """
    d = as_date(day)
    prints = print_attr.agg(F.sum("d_econ").alias("intraday_d_econ"), F.count(F.lit(1)).alias("n_prints"))
    change = lambda df, name: df.where(F.col("as_of_date") == F.lit(d)).agg(F.sum("d_econ").alias(name))
    one = prints.withColumn("as_of_date", F.lit(d))
    for df, name in ((daily_attr, "daily_d_econ"), (daily_on_prints_grid, "_same_grid")):
        one = one.join(change(df, name).withColumn("as_of_date", F.lit(d)), "as_of_date")
    diff = F.col("intraday_d_econ") - F.col("_same_grid")
    allowed = F.greatest(F.lit(float(tolerance_usd)), F.lit(tolerance_share) * F.abs(F.col("daily_d_econ")))
    ok = F.coalesce(F.abs(diff) <= allowed, F.lit(False))
    return one.select("as_of_date", "n_prints", "intraday_d_econ", "daily_d_econ",
                      (F.col("daily_d_econ") - F.col("_same_grid")).alias("grid_effect_usd"), diff.alias("difference_usd"),
                      ok.alias("reconciled"), (~ok).alias("proposals_blocked"))


def due_to_close(states: DataFrame, t, hours: int = 4) -> DataFrame:
    """Clear-to-close or scheduled locks with a close in [t, t + hours); null facility is unassigned."""
    t = as_ts(t)
    return (states.where(F.col("status").isin("ctc", "scheduled")
                         & (F.col("scheduled_close_ts") >= F.lit(t))
                         & (F.col("scheduled_close_ts") < F.lit(t + dt.timedelta(hours=hours))))
                  .withColumn("facility", F.coalesce(F.col("facility"), F.lit("unassigned"))))

