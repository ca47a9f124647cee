"""Desk reports over the stored facts; each takes its day or window as an argument."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.codes import CHANNEL_GROUPS, OPEN_STATUSES, PURPOSE_GROUPS, mapped
from ..functions.ratios import safe_div
from ..functions.timeutil import as_date, month_start_back

SHEET_COLS = ["gross_locked_upb", "ptwlv_usd", "hfs_upb_usd", "pipeline_mtm_usd", "hedge_mtm_usd", "net_mtm_usd",
              "pipeline_dv01_usd", "hedge_dv01_usd", "hedge_short_usd"]


def morning_sheet(spark: SparkSession, pbc: DataFrame, day) -> DataFrame:
    """One row for ``day``: volumes, MTMs, DV01s, PT and duration coverage, net DV01 share.

    A day without rows still gives its row, with null measures.
    """
    d = as_date(day)
    day_df = spark.createDataFrame([(d,)], "as_of_date date")
    s = pbc.where(F.col("as_of_date") == F.lit(d)).groupBy("as_of_date").agg(*[F.sum(c).alias(c) for c in SHEET_COLS])
    j = day_df.join(s, "as_of_date", "left")
    return j.select("as_of_date", F.col("gross_locked_upb").alias("locked_upb"), "ptwlv_usd", "hfs_upb_usd",
                    "pipeline_mtm_usd", "hedge_mtm_usd", "net_mtm_usd", "pipeline_dv01_usd", "hedge_dv01_usd",
                    safe_div(F.col("hedge_short_usd"), F.col("ptwlv_usd") + F.col("hfs_upb_usd")).alias("pt_coverage"),
                    safe_div(F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd")).alias("duration_coverage"),
                    safe_div(F.col("pipeline_dv01_usd") - F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd")).alias("net_dv01_pct"))


def coupon_drill(pbc: DataFrame, day) -> DataFrame:
    """Coverage per coupon for a day, largest absolute net DV01 share first (nulls last)."""
    p = pbc.where(F.col("as_of_date") == F.lit(as_date(day)))
    p = p.select("coupon_bucket", "ptwlv_usd", "hfs_upb_usd", "hedge_short_usd",
                 safe_div(F.col("hedge_short_usd"), F.col("ptwlv_usd") + F.col("hfs_upb_usd")).alias("pt_coverage"),
                 safe_div(F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd")).alias("duration_coverage"),
                 safe_div(F.col("pipeline_dv01_usd") - F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd")).alias("net_dv01_pct"))
    # One day's coupons: a handful of rows, ranked in a single small window.
    w = Window.orderBy(F.abs(F.col("net_dv01_pct")).desc_nulls_last(), F.col("coupon_bucket").asc())
    return p.withColumn("rank", F.row_number().over(w).cast("int"))


def open_book_by_note_itm(with_note: DataFrame, day) -> DataFrame:
    """Open book (funded included) for a day by channel, note structure and ITM bucket."""
    s = with_note.where(F.col("as_of_date") == F.lit(as_date(day)))
    return (s.groupBy("channel", "note_structure", "itm_bucket")
             .agg(F.count(F.lit(1)).alias("n_locks"), F.sum(F.col("upb").cast("double")).alias("upb_usd"),
                  F.sum("pt_weighted_upb").alias("ptwlv_usd"), F.sum("econ_usd").alias("econ_usd"),
                  F.avg("pt").alias("mean_pt"),
                  F.avg(F.when(F.col("pt_source") == "default", 1.0).otherwise(0.0)).alias("default_pt_share")))


def attribution_window(attribution: DataFrame, as_of, days: int = 10) -> DataFrame:
    """Trailing window of the daily waterfall with the residual's share of the change."""
    a = as_date(as_of)
    w = attribution.where((F.col("as_of_date") > F.lit(a - dt.timedelta(days=days))) & (F.col("as_of_date") <= F.lit(a)))
    return w.select("as_of_date", "d_econ", "pnl_market", "pnl_pt_revision", "pnl_residual", "hedge_pnl_usd",
                    "net_desk_pnl_usd", safe_div(F.abs(F.col("pnl_residual")), F.abs(F.col("d_econ"))).alias("residual_share"))


def hedge_offset_window(attribution: DataFrame, rollup: DataFrame, as_of, days: int = 10) -> DataFrame:
    """Offset of the hedge mark change alone (no pair-off cash) against the pipeline move."""
    a = as_date(as_of)
    rng = (F.col("as_of_date") > F.lit(a - dt.timedelta(days=days))) & (F.col("as_of_date") <= F.lit(a))
    j = (attribution.where(rng).select("as_of_date", (F.col("pnl_market") + F.col("pnl_pt_revision")).alias("pipeline_move_usd"))
         .join(rollup.where(rng).select("as_of_date", "hedge_mtm_usd"), "as_of_date"))
    # One row per date in a short window: a single small window is fine.
    w = Window.orderBy("as_of_date")
    d = F.col("hedge_mtm_usd") - F.lag("hedge_mtm_usd").over(w)
    return (j.withColumn("d_hedge_mtm_usd", d)
             .withColumn("offset_ratio", safe_div(-F.col("d_hedge_mtm_usd"), F.col("pipeline_move_usd"))))


def default_pt_leak(snapshots: DataFrame, day) -> DataFrame:
    """How much of a day's book is scored by leaf, parent, default or funded pull-through."""
    s = snapshots.where(F.col("as_of_date") == F.lit(as_date(day)))
    return (s.groupBy("pt_source")
             .agg(F.count(F.lit(1)).alias("n_locks"), F.sum(F.col("upb").cast("double")).alias("upb_usd"),
                  F.sum("pt_weighted_upb").alias("ptwlv_usd"), F.avg("pt").alias("mean_pt")))


def realized_l2f(vintage: DataFrame, as_of, months: int = 12) -> DataFrame:
    """Labelled vintages from the month ``months`` back, with channel and purpose groups."""
    start = month_start_back(as_of, months)
    v = vintage.where(F.col("lock_month") >= F.lit(start))
    return v.select("lock_month", "channel", mapped(F.col("channel"), CHANNEL_GROUPS).alias("channel_group"),
                    "product", "purpose", mapped(F.col("purpose"), PURPOSE_GROUPS).alias("purpose_group"),
                    "n_locks", "n_funded", "pt_count", "pt_vol", "fallout_rate")


def print_vs_sod(prints: DataFrame, pbc: DataFrame, day) -> DataFrame:
    """Latest intraday print per coupon against the previous calendar day's position."""
    d = as_date(day)
    latest = (prints.groupBy("coupon_bucket")
                    .agg(F.max(F.struct("print_ts", "ptwlv_usd", "hfs_upb_usd", "hedge_short_usd")).alias("p"))
                    .select("coupon_bucket", F.col("p.print_ts").alias("latest_print_ts"),
                            F.col("p.ptwlv_usd").alias("ptwlv_now"), F.col("p.hfs_upb_usd").alias("_hfs_now"),
                            F.col("p.hedge_short_usd").alias("_short_now")))
    sod = pbc.where(F.col("as_of_date") == F.lit(d - dt.timedelta(days=1))).select(
        "coupon_bucket", F.col("ptwlv_usd").alias("ptwlv_sod"), F.col("hfs_upb_usd").alias("_hfs_sod"),
        F.col("hedge_short_usd").alias("_short_sod"))
    j = latest.join(sod, "coupon_bucket", "full_outer")
    return j.select("coupon_bucket", "latest_print_ts", "ptwlv_sod", "ptwlv_now",
                    (F.coalesce(F.col("ptwlv_now"), F.lit(0.0)) - F.coalesce(F.col("ptwlv_sod"), F.lit(0.0))).alias("d_ptwlv"),
                    safe_div(F.col("_short_sod"), F.col("ptwlv_sod") + F.col("_hfs_sod")).alias("pt_coverage_sod"),
                    safe_div(F.col("_short_now"), F.col("ptwlv_now") + F.col("_hfs_now")).alias("pt_coverage_now"))


def is_open(c="status"):
    return F.col(c).isin(*OPEN_STATUSES)
