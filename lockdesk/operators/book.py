"""The lock book: lock state as of a date (or print), risk measures, daily snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.asof import Periods, latest_on_periods, state_intervals
from ..functions.codes import (FALLOUT_STATUSES, OPEN_STATUSES, TERMINAL_STATUSES, code,
                               itm_bucket, status_rank)
from ..functions.timeutil import ceil_minutes
from ..settings import DEFAULTS, DeskSettings

PTS = "decimal(12,6)"


def lock_headers(locks: DataFrame) -> DataFrame:
    """Lock headers with codes normalised (status, purpose, channel, occupancy lower-cased)."""
    return locks.select(
        "lock_id", "loan_id", "lock_ts", "expire_ts", "original_upb", "note_rate",
        F.trim("product").alias("product"), code("purpose").alias("purpose"),
        code("occupancy").alias("occupancy"), code("channel").alias("channel"),
        F.trim("coupon_bucket").alias("coupon_bucket"),
        F.col("lock_net_price").alias("header_lock_net_price"),
        F.col("borrower_buy_price").alias("header_borrower_buy_price"),
        "planned_lo_comp_pts", "planned_orig_cost_pts",
        code("status").alias("header_status"), "scheduled_close_ts", F.trim("facility").alias("facility"))


def history_rows(history: DataFrame) -> DataFrame:
    return history.select(
        "lock_id", "status_ts", code("status").alias("status"), "upb", "net_price_current",
        "days_to_expire", "borrower_buy_price", "lock_net_price")


def history_rank(h: DataFrame) -> Column:
    """Ranking struct of a status row: latest time, then later stage, larger price, larger upb.

    Spark orders a null struct field first, so ``max`` prefers a non-null price (nulls last).
    The remaining fields make the pick deterministic for otherwise tied rows.
    """
    return F.struct(
        F.col("status_ts"), status_rank(F.col("status")).alias("rank"), F.col("net_price_current"),
        F.col("upb"), F.col("status"), F.col("days_to_expire"), F.col("borrower_buy_price"),
        F.col("lock_net_price"))


def _period_of(ts: Column, periods: Periods) -> Column:
    """First period that sees ``ts``, which isn't after the last one; that one may lie off the minute grid."""
    return F.to_date(ts) if periods.is_daily else F.least(ceil_minutes(ts, periods.minutes), periods.lit(periods.end))


def _cutoff_filter(ts: Column, periods: Periods) -> Column:
    """Raw-column form of ``period(ts) <= end`` so the filter reaches the Parquet scan."""
    import datetime as dt
    if periods.is_daily:
        end = periods.end + dt.timedelta(days=1)
        return ts < F.lit(dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc))
    return ts <= F.lit(periods.end)


def lock_states(locks: DataFrame, history: DataFrame, periods: Periods, *,
                open_only: bool = False, name: str = "as_of_date", as_runs: bool = False) -> DataFrame:
    """State of each lock on every period from its lock time to ``periods.end``.

    With ``as_runs`` a state is one row for all periods in a row that it holds for, from ``run_from`` to
    ``run_to``, and not a row for each.

    On period P a lock exists when ``lock_ts`` falls before the end of P; its row is the latest
    status row visible at P (ties broken as in ``history_rank``), else the header.  With
    ``open_only`` the terminal states (fallen out, expired, sold) are dropped *before* the
    per-period rows are generated, so dead locks cost nothing on later dates.
    """
    hdr = lock_headers(locks).where(_cutoff_filter(F.col("lock_ts"), periods))
    h = history_rows(history).where(_cutoff_filter(F.col("status_ts"), periods))
    iv = state_intervals(h, ["lock_id"], _period_of(F.col("status_ts"), periods), history_rank(h), periods)

    start, end = periods.lit(periods.start), periods.lit(periods.end)
    lo = F.greatest(_period_of(F.col("lock_ts"), periods), start)
    no_state = F.when(F.lit(False), F.col("_best"))
    with_state = F.struct(F.greatest(F.col("_from"), lo).alias("lo"), F.col("_to").alias("hi"),
                          F.col("_best").alias("b"))
    before_state = F.struct(lo.alias("lo"), F.coalesce(periods.prev(F.col("_from")), end).alias("hi"),
                            no_state.alias("b"))
    segments = (F.when(F.col("_from").isNull(), F.array(before_state))
                 .when(F.col("_from") == F.col("_first"), F.array(with_state, before_state))
                 .otherwise(F.array(with_state)))

    seg = (hdr.join(iv, "lock_id", "left")
              .select("*", F.explode(segments).alias("_seg"))
              .where(F.col("_seg.lo") <= F.col("_seg.hi"))
              .withColumn("status", F.coalesce(F.col("_seg.b.status"), F.col("header_status"))))
    if open_only:
        seg = seg.where(~F.col("status").isin(*TERMINAL_STATUSES))
    if as_runs and periods.times:
        held = seg.withColumn("_held", periods.sequence(F.col("_seg.lo"), F.col("_seg.hi"))).where(F.size("_held") > 0)
        when, out = ["run_from", "run_to"], held.select("*", F.array_min("_held").alias("run_from"), F.array_max("_held").alias("run_to"))
    elif as_runs:
        when, out = ["run_from", "run_to"], seg.select("*", F.col("_seg.lo").alias("run_from"), F.col("_seg.hi").alias("run_to"))
    else:
        when, out = [name], seg.select("*", F.explode(periods.sequence(F.col("_seg.lo"), F.col("_seg.hi"))).alias(name))
    b = "_seg.b."
    return out.select(
        *when, "lock_id", "loan_id", "status", F.col(b + "status_ts").alias("status_ts"),
        F.coalesce(F.col(b + "upb"), F.col("original_upb")).alias("upb"),
        F.col(b + "net_price_current").alias("net_price_current"),
        F.coalesce(F.col(b + "lock_net_price"), F.col("header_lock_net_price")).alias("lock_net_price"),
        F.coalesce(F.col(b + "borrower_buy_price"), F.col("header_borrower_buy_price")).alias("borrower_buy_price"),
        F.col(b + "days_to_expire").alias("days_to_expire"),
        "channel", "purpose", "product", "coupon_bucket",
        F.col("status").isin(*TERMINAL_STATUSES).alias("is_terminal"),
        (F.col("status") == "funded").alias("is_funded"),
        F.col("status").isin(*FALLOUT_STATUSES).alias("is_fallout"),
        "lock_ts", "expire_ts", "original_upb", "occupancy", "scheduled_close_ts", "facility",
        "header_lock_net_price", "header_borrower_buy_price",
        "planned_lo_comp_pts", "planned_orig_cost_pts")


LOCK_ASOF_COLUMNS = ["as_of_date", "lock_id", "status", "status_ts", "upb", "net_price_current",
                     "lock_net_price", "borrower_buy_price", "days_to_expire", "channel", "purpose",
                     "product", "coupon_bucket", "is_terminal", "is_funded", "is_fallout"]


def lock_asof(locks: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Every lock locked before the end of ``as_of`` with its state on that date."""
    return lock_states(locks, history, Periods(as_of, as_of)).select(*LOCK_ASOF_COLUMNS)


def eod_marks_on_periods(marks: DataFrame, periods: Periods, name: str = "as_of_date") -> DataFrame:
    """Latest end-of-day TBA mark per coupon dated on or before each date (weekends: Friday's)."""
    m = (marks.where(F.col("print_ts").isNull() & (F.col("as_of_date") <= F.lit(periods.end)))
              .select(F.trim("coupon_bucket").alias("coupon_bucket"), "as_of_date", "tba_price_pts",
                      "tba_eff_duration"))
    best = F.struct("as_of_date", "tba_price_pts", "tba_eff_duration")
    return (latest_on_periods(m, ["coupon_bucket"], F.col("as_of_date"), best, periods, name)
            .select("coupon_bucket", name, F.col("_best.as_of_date").alias("mark_date"),
                    F.col("_best.tba_price_pts").alias("tba_price_pts"),
                    F.col("_best.tba_eff_duration").alias("tba_eff_duration")))


def with_price_move(states: DataFrame) -> DataFrame:
    """P_now, P_lock, P_buy, the price move and its ITM bucket."""
    p_now = F.coalesce(F.col("net_price_current"), F.col("lock_net_price"))
    return (states
            .withColumn("price_now_pts", p_now)
            .withColumn("price_move_pts", (p_now - F.col("lock_net_price")).cast(PTS))
            .withColumn("itm_bucket", itm_bucket(F.col("price_move_pts"))))


RISK_COLUMNS = ["as_of_date", "lock_id", "status", "channel", "purpose", "product", "coupon_bucket",
                "itm_bucket", "upb", "pt", "pt_source", "pt_n", "price_move_pts", "pt_weighted_upb",
                "expected_lock_margin_usd", "pipeline_mtm_usd", "pipeline_dv01_usd", "econ_usd",
                "tba_price_pts"]


def risk_measures(scored: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """The eight per-lock measures from a scored book (needs pt, upb and the three prices)."""
    w = F.col("upb").cast("double") * F.col("pt")
    p_now, p_lock, p_buy = F.col("price_now_pts"), F.col("lock_net_price"), F.col("borrower_buy_price")
    return (scored
            .withColumn("pt_weighted_upb", w)
            .withColumn("expected_lock_margin_usd", w * (p_lock - p_buy).cast("double") / 100.0)
            .withColumn("pipeline_mtm_usd", w * F.col("price_move_pts").cast("double") / 100.0)
            .withColumn("pipeline_dv01_usd", w * F.lit(settings.default_duration) / 10000.0)
            .withColumn("econ_usd", w * (p_now - p_buy).cast("double") / 100.0))


def lock_risk_on_periods(locks: DataFrame, history: DataFrame, marks: DataFrame, grid: DataFrame,
                         periods: Periods, settings: DeskSettings = DEFAULTS,
                         grid_for_date: DataFrame | None = None) -> DataFrame:
    """Risk rows of every open or funded-unsold lock on every date of ``periods``.

    ``grid`` is one published pull-through grid.  For a backfill, pass ``grid_for_date``
    (as_of_date -> grid_as_of_date) and a grid holding several dates; each date is then scored
    with the grid in force that day.
    """
    from .pullthrough import pt_score

    book = with_price_move(lock_states(locks, history, periods, open_only=True))
    if grid_for_date is not None:
        book = book.join(grid_for_date, "as_of_date", "left")
    scored = pt_score(book.withColumnRenamed("itm_bucket", "rate_itm_bucket"), grid, settings,
                      keep=True).withColumnRenamed("rate_itm_bucket", "itm_bucket")
    marks_d = eod_marks_on_periods(marks, periods).select("coupon_bucket", "as_of_date", "tba_price_pts")
    out = risk_measures(scored, settings).join(marks_d, ["coupon_bucket", "as_of_date"], "left")
    return out


def lock_risk(locks, history, marks, grid, as_of, settings: DeskSettings = DEFAULTS) -> DataFrame:
    return lock_risk_on_periods(locks, history, marks, grid, Periods(as_of, as_of), settings).select(*RISK_COLUMNS)


def lock_econ_daily(snapshots: DataFrame, prices: DataFrame) -> DataFrame:
    """Stored snapshots with the pull-through actually used (1 once funded) and econ recomputed.

    ``prices`` gives P_now and P_buy per (as_of_date, lock_id), as the lock state of that date.
    The stored ``econ_usd`` is replaced, never duplicated.
    """
    pt_used = F.when(F.col("status") == "funded", F.lit(1.0)).otherwise(F.col("pt").cast("double"))
    j = snapshots.drop("econ_usd").join(prices, ["as_of_date", "lock_id"], "left")
    return (j.withColumn("pt_used", pt_used)
             .withColumn("econ_usd", F.col("upb").cast("double") * F.col("pt_used")
                         * (F.col("price_now_pts") - F.col("buy_price_pts")).cast("double") / 100.0)
             .select("as_of_date", "lock_id", "status", "channel", "upb", "pt_used", "price_now_pts",
                     "buy_price_pts", "econ_usd"))


def snapshot_prices(locks: DataFrame, history: DataFrame, periods: Periods) -> DataFrame:
    """P_now, P_buy and P_lock of every live lock on each date."""
    st = with_price_move(lock_states(locks, history, periods, open_only=True))
    return st.select("as_of_date", "lock_id", F.col("price_now_pts").cast(PTS).alias("price_now_pts"),
                     F.col("borrower_buy_price").alias("buy_price_pts"),
                     F.col("lock_net_price").alias("lock_price_pts"))


def classify_tape(locks: DataFrame, grid: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Split the flat lock tape into open, hfs, sold, out, never_locked and unknown.

    Open rows are scored on the grid at a zero price move (bucket atm); hfs carries 1, out 0,
    the rest no pull-through.
    """
    from .pullthrough import pt_score

    hdr = lock_headers(locks)
    st = hdr.withColumn("status", F.col("header_status"))
    cls = (F.when(F.col("lock_ts").isNull(), "never_locked")
            .when(F.col("status").isin(*OPEN_STATUSES), "open")
            .when(F.col("status") == "funded", "hfs")
            .when(F.col("status") == "sold", "sold")
            .when(F.col("status").isin("fallen_out", "expired", "withdrawn", "denied"), "out")
            .otherwise("unknown"))
    st = st.withColumn("tape_class", cls)
    opened = st.where(F.col("tape_class") == "open").withColumn("rate_itm_bucket", F.lit("atm"))
    opened = opened.withColumn("upb", F.col("original_upb"))
    scored = pt_score(opened, grid, settings, keep=True).select("lock_id", "pt", "pt_source")
    res = st.join(scored, "lock_id", "left")
    pt = (F.when(F.col("tape_class") == "open", F.col("pt"))
           .when(F.col("tape_class") == "hfs", F.lit(1.0))
           .when(F.col("tape_class") == "out", F.lit(0.0))
           .otherwise(F.lit(None).cast("double")))
    src = F.when(F.col("tape_class") == "open", F.col("pt_source")).otherwise(F.col("tape_class"))
    return (res.withColumn("pt", pt).withColumn("pt_source", src)
               .select("lock_id", "tape_class", "pt", "pt_source",
                       (F.col("original_upb").cast("double") * F.col("pt")).alias("weighted_upb")))
