"""Desk position: pipeline beside hedge per date and coupon, rollups, coverage and policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import OPEN_STATUSES, side, side_sign
from ..functions.ratios import safe_div, zero_if_null
from ..settings import DEFAULTS, DeskSettings
from .book import eod_marks_on_periods


def _pipeline_sums():
    is_open = F.col("status").isin(*OPEN_STATUSES)
    is_hfs = F.col("status") == "funded"

    def s(c, cond=None):
        v = F.col(c).cast("double")
        return F.coalesce(F.sum(v if cond is None else F.when(cond, v)), F.lit(0.0))
    return [s("upb", is_open).alias("gross_locked_upb"), s("pt_weighted_upb", is_open).alias("ptwlv_usd"),
            s("upb", is_hfs).alias("hfs_upb_usd"), s("pipeline_mtm_usd").alias("pipeline_mtm_usd"),
            s("econ_usd").alias("econ_usd"), s("pipeline_dv01_usd").alias("pipeline_dv01_usd")]


def daily_position(snapshots: DataFrame) -> DataFrame:
    """Per date: gross locked UPB, PTWLV, HFS, hedgeable, MTM, econ and DV01."""
    return (snapshots.groupBy("as_of_date").agg(*_pipeline_sums())
                     .withColumn("hedgeable_usd", F.col("ptwlv_usd") + F.col("hfs_upb_usd"))
                     .select("as_of_date", "gross_locked_upb", "ptwlv_usd", "hfs_upb_usd", "hedgeable_usd",
                             "pipeline_mtm_usd", "econ_usd", "pipeline_dv01_usd"))


def hedge_trades_clean(trades: DataFrame) -> DataFrame:
    return trades.select("trade_id", "trade_ts", F.trim("coupon_bucket").alias("coupon_bucket"),
                         side("side").alias("side"), "notional", "price_pts", "pairoff_ts",
                         "pairoff_price_pts", "counterparty")


def hedge_lots(trades: DataFrame, marks: DataFrame, periods: Periods) -> DataFrame:
    """Open TBA lots on each date with mark, MTM and DV01.

    A lot is open on D from its trade date while its pair-off date is after D; each trade is
    expanded only over the dates it is open.
    """
    t = hedge_trades_clean(trades)
    start, end = periods.lit(periods.start), periods.lit(periods.end)
    lo = F.greatest(F.to_date("trade_ts"), start)
    hi = F.least(F.coalesce(F.date_sub(F.to_date("pairoff_ts"), 1), end), end)
    lots = (t.where(lo <= hi).withColumn("as_of_date", F.explode(F.sequence(lo, hi)))
             .withColumn("_sign", side_sign(F.col("side"))))
    m = eod_marks_on_periods(marks, periods).select(
        "coupon_bucket", "as_of_date", F.col("tba_price_pts").alias("mark_pts"),
        F.col("tba_eff_duration").alias("duration"))
    j = lots.join(m, ["coupon_bucket", "as_of_date"], "left")
    signed = F.col("_sign") * F.col("notional").cast("double")
    return j.select("as_of_date", "trade_id", "coupon_bucket", "side", signed.alias("short_usd"),
                    "mark_pts", "duration",
                    (signed * (F.col("price_pts") - F.col("mark_pts")).cast("double") / 100.0).alias("lot_mtm_usd"),
                    (signed * F.col("duration").cast("double") / 10000.0).alias("lot_dv01_usd"))


PIPE_COLS = ["gross_locked_upb", "ptwlv_usd", "hfs_upb_usd", "pipeline_mtm_usd", "econ_usd", "pipeline_dv01_usd"]
HEDGE_COLS = ["hedge_short_usd", "hedge_mtm_usd", "hedge_dv01_usd"]


def pipeline_by_coupon(snapshots: DataFrame) -> DataFrame:
    return (snapshots.groupBy("as_of_date", "coupon_bucket")
                     .agg(*_pipeline_sums(),
                          F.sum(F.col("expected_lock_margin_usd").cast("double")).alias("_margin"),
                          F.sum(F.col("pt_weighted_upb").cast("double")).alias("_w")))


def hedge_by_coupon(lots: DataFrame) -> DataFrame:
    return (lots.groupBy("as_of_date", "coupon_bucket")
                .agg(F.sum(zero_if_null("short_usd")).alias("hedge_short_usd"),
                     F.sum(zero_if_null("lot_mtm_usd")).alias("hedge_mtm_usd"),
                     F.sum(zero_if_null("lot_dv01_usd")).alias("hedge_dv01_usd")))


def position_by_coupon(snapshots: DataFrame, lots: DataFrame) -> DataFrame:
    """Pipeline beside hedge per (date, hedge coupon); a missing side counts 0."""
    j = pipeline_by_coupon(snapshots).join(hedge_by_coupon(lots), ["as_of_date", "coupon_bucket"], "full_outer")
    z = {c: zero_if_null(c).alias(c) for c in PIPE_COLS + HEDGE_COLS}
    return j.select(
        "as_of_date", "coupon_bucket", *[z[c] for c in PIPE_COLS],
        (F.lit(10000.0) * safe_div(F.col("_margin"), F.col("_w"))).alias("locked_margin_bps"),
        *[z[c] for c in HEDGE_COLS],
        (zero_if_null("pipeline_mtm_usd") + zero_if_null("hedge_mtm_usd")).alias("net_mtm_usd"))


ROLLUP_SUMS = PIPE_COLS + HEDGE_COLS + ["net_mtm_usd"]


def coverage_ratios(df: DataFrame) -> DataFrame:
    """Gross, PT and duration coverage and net DV01 share from summed columns."""
    return (df.withColumn("gross_coverage", safe_div(F.col("hedge_short_usd"),
                                                     F.col("gross_locked_upb") + F.col("hfs_upb_usd")))
              .withColumn("pt_coverage", safe_div(F.col("hedge_short_usd"), F.col("ptwlv_usd") + F.col("hfs_upb_usd")))
              .withColumn("duration_coverage", safe_div(F.col("hedge_dv01_usd"), F.col("pipeline_dv01_usd")))
              .withColumn("net_dv01_pct", safe_div(F.col("pipeline_dv01_usd") - F.coalesce(F.col("hedge_dv01_usd"), F.lit(0.0)),
                                                   F.col("pipeline_dv01_usd"))))


def position_rollup(pbc: DataFrame) -> DataFrame:
    """Daily desk position: sums over coupons, ratios recomputed from the sums."""
    s = pbc.groupBy("as_of_date").agg(*[F.sum(c).alias(c) for c in ROLLUP_SUMS])
    return coverage_ratios(s).select("as_of_date", *ROLLUP_SUMS, "gross_coverage", "pt_coverage",
                                     "duration_coverage", "net_dv01_pct")


def coverage_by_grain(pbc: DataFrame) -> DataFrame:
    """Coverage per date and coupon family (coupon_bucket without its last ``_part``)."""
    fam = F.regexp_extract(F.col("coupon_bucket"), r"^(.*)_[^_]*$", 1)
    fam = F.when(fam == "", F.col("coupon_bucket")).otherwise(fam)
    cols = ["hedge_short_usd", "ptwlv_usd", "hfs_upb_usd", "gross_locked_upb", "pipeline_dv01_usd", "hedge_dv01_usd"]
    s = pbc.groupBy("as_of_date", fam.alias("coupon_family")).agg(*[F.sum(c).alias(c) for c in cols])
    return coverage_ratios(s).select("as_of_date", "coupon_family", "hedge_short_usd", "ptwlv_usd", "hfs_upb_usd",
                                     "pipeline_dv01_usd", "hedge_dv01_usd", "gross_coverage", "pt_coverage",
                                     "duration_coverage", "net_dv01_pct")


def policy_breaches(rollup: DataFrame, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Two tests per date: PT coverage inside the band, |net DV01 share| within the limit."""
    lo, hi, lim = settings.coverage_low, settings.coverage_high, settings.net_dv01_limit
    tests = F.array(
        F.struct(F.lit("pt_coverage_band").alias("test"), F.col("pt_coverage").alias("observed"),
                 F.lit(lo).alias("low"), F.lit(hi).alias("high")),
        F.struct(F.lit("net_dv01_limit").alias("test"), F.col("net_dv01_pct").alias("observed"),
                 F.lit(-lim).alias("low"), F.lit(lim).alias("high")))
    t = rollup.select("as_of_date", F.explode(tests).alias("t")).select("as_of_date", "t.*")
    obs = F.col("observed")
    breached = (obs.isNull() | F.when(F.col("test") == "pt_coverage_band", (obs < F.col("low")) | (obs > F.col("high")))
                .otherwise(F.abs(obs) > F.lit(lim)))
    return t.withColumn("breached", breached)


def hedge_policy_history(rollup: DataFrame, policies: DataFrame) -> DataFrame:
    """Each date's coverage and net DV01 share by the policy in force, with the days in breach so far.

    ``policies`` has policy_as_of, coverage_low, coverage_high and net_dv01_limit; a date is judged by the newest
    one not after it, and one before the first policy is in breach.  ``days_in_breach`` counts the dates of an
    unbroken run of breaches; a new policy doesn't start it afresh.
    """
    inside = policies.columns
    p = (rollup.select("as_of_date", "pt_coverage", "net_dv01_pct")
         .join(F.broadcast(policies), F.col("policy_as_of") <= F.col("as_of_date"), "left")
         .groupBy("as_of_date", "pt_coverage", "net_dv01_pct").agg(F.max(F.struct("policy_as_of", *[c for c in inside if c != "policy_as_of"])).alias("p")))
    test = lambda name, observed, low, high: F.struct(F.lit(name).alias("test"), F.col(observed).alias("observed"),
                                                      low.alias("low"), high.alias("high"))
    limit = F.col("p.net_dv01_limit")
    t = p.select("as_of_date", F.col("p.policy_as_of").alias("policy_as_of"), F.explode(F.array(
        test("pt_coverage_band", "pt_coverage", F.col("p.coverage_low"), F.col("p.coverage_high")),
        test("net_dv01_limit", "net_dv01_pct", -limit, limit))).alias("t")).select("as_of_date", "policy_as_of", "t.*")
    t = t.withColumn("breached", ~F.coalesce(F.col("observed").between(F.col("low"), F.col("high")), F.lit(False)))
    # One row per date and test.
    so_far = Window.partitionBy("test").orderBy("as_of_date")
    t = t.withColumn("_run", F.count(F.when(~F.col("breached"), 1)).over(so_far))
    days = F.count(F.when(F.col("breached"), 1)).over(Window.partitionBy("test", "_run").orderBy("as_of_date"))
    return t.withColumn("days_in_breach", days.cast("int")).drop("_run")


def target_hedge(pipeline: DataFrame) -> DataFrame:
    """Stand-in blotter: per (date, coupon) with pipeline rows, the short that gives coverage 1.

    ``pipeline`` is the pipeline side of the position (``pipeline_by_coupon``); trades are ignored.
    """
    tgt = F.col("ptwlv_usd") + F.col("hfs_upb_usd")
    return pipeline.select("as_of_date", "coupon_bucket", tgt.alias("target_short_usd"),
                           safe_div(tgt, F.col("ptwlv_usd") + F.col("hfs_upb_usd")).alias("pt_coverage_with_target"))


def bump_expr(coupon: F.Column, bumps: dict[str, float]) -> F.Column:
    """Per-coupon price bump from a prefix map; the longest matching prefix wins, else 0."""
    expr = None
    for prefix in sorted(bumps, key=len, reverse=True):
        cond = coupon.startswith(prefix)
        expr = F.when(cond, F.lit(float(bumps[prefix]))) if expr is None else expr.when(cond, F.lit(float(bumps[prefix])))
    return F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))


def reprice_book(risk: DataFrame, bumps: dict[str, float]) -> DataFrame:
    """Revalue each lock under a per-coupon price bump, holding its pull-through."""
    r = risk.withColumn("bump_pts", bump_expr(F.col("coupon_bucket"), bumps))
    w = F.col("pt_weighted_upb")
    bumped = F.col("price_now_pts").cast("double") + F.col("bump_pts")
    econ_b = w * (bumped - F.col("borrower_buy_price").cast("double")) / 100.0
    return r.select("lock_id", "coupon_bucket", "bump_pts", bumped.alias("bumped_price_pts"), "econ_usd",
                    econ_b.alias("econ_bumped_usd"),
                    (w * (bumped - F.col("lock_net_price").cast("double")) / 100.0).alias("mtm_bumped_usd"),
                    (econ_b - F.col("econ_usd")).alias("delta_econ_usd"))
