"""The book and its hedge under parallel shifts of the yield curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import OPEN_STATUSES, itm_bucket
from ..functions.ratios import safe_div
from ..functions.timeutil import as_date
from ..settings import DEFAULTS, DeskSettings
from .book import PTS
from .pullthrough import pt_score


def market_durations(locks: DataFrame, marks: DataFrame, as_of, without: tuple[str, ...] = ("JUMBO_30",)) -> DataFrame:
    """(product, coupon_bucket, duration) of every pair that has been locked, from the coupon's latest known duration.

    Only end-of-day marks up to ``as_of`` count.  Products in ``without`` don't trade like their coupon.
    """
    m = marks.where(F.col("print_ts").isNull() & (F.col("as_of_date") <= F.lit(as_date(as_of))) & F.col("tba_eff_duration").isNotNull())
    latest = m.groupBy(F.trim("coupon_bucket").alias("coupon_bucket")).agg(
        F.max(F.struct("as_of_date", "tba_eff_duration"))["tba_eff_duration"].alias("duration"))
    pairs = locks.select(F.trim("product").alias("product"), F.trim("coupon_bucket").alias("coupon_bucket")).distinct()
    return pairs.where(~F.col("product").isin(*without)).join(latest, "coupon_bucket").select("product", "coupon_bucket", "duration")


def rate_shock_ladder(risk: DataFrame, lots: DataFrame, grid: DataFrame, durations: DataFrame, shocks: list[int],
                      settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Value, hedge and coverage per shock (basis points) and coupon.

    Prices fall by duration times shock.  Borrowers react: each open lock moves to the price bucket of its new
    price and is scored again on the same grid.  A lock is read once for all shocks, and its rows are summed
    before they are shuffled.  A pair without a duration has the desk's default.
    """
    duration = F.coalesce(F.col("duration"), F.lit(settings.default_duration)).cast("decimal(8,4)")
    book = (risk.select("lock_id", "status", "channel", "purpose", "product", "coupon_bucket", "upb", "price_now_pts",
                        "lock_net_price", "borrower_buy_price")
            .join(F.broadcast(durations), ["product", "coupon_bucket"], "left")
            .withColumn("shock_bps", F.explode(F.array(*map(F.lit, sorted({0, *shocks})))))
            .withColumn("price", (F.col("price_now_pts") - duration * F.col("shock_bps") / 100).cast(PTS))
            .withColumn("rate_itm_bucket", itm_bucket((F.col("price") - F.col("lock_net_price")).cast(PTS))))
    scored = pt_score(book, grid, settings, keep=True)
    is_open = F.col("status").isin(*OPEN_STATUSES)
    total = lambda v: F.coalesce(F.sum(v), F.lit(0.0))
    pipe = scored.groupBy("shock_bps", "coupon_bucket").agg(
        total(F.when(is_open, F.col("pt_weighted_upb"))).alias("ptwlv_usd"),
        total(F.when(F.col("status") == "funded", F.col("upb").cast("double"))).alias("hfs_upb_usd"),
        total(F.col("pt_weighted_upb") * (F.col("price") - F.col("borrower_buy_price")).cast("double") / 100.0).alias("_econ"))
    # One row per shock in each coupon's window.
    still = F.max(F.when(F.col("shock_bps") == 0, F.col("_econ"))).over(Window.partitionBy("coupon_bucket"))
    pipe = pipe.withColumn("pipeline_change_usd", F.col("_econ") - still)
    hedge = (lots.groupBy("coupon_bucket").agg(total(F.col("lot_dv01_usd")).alias("_dv01"), total(F.col("short_usd")).alias("_short"))
             .withColumn("shock_bps", F.explode(F.array(*map(F.lit, shocks)))))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    both = pipe.where(F.col("shock_bps").isin(*shocks)).join(hedge, ["shock_bps", "coupon_bucket"], "full_outer")
    change = F.col("shock_bps") * zero("_dv01")
    return both.select(
        "shock_bps", "coupon_bucket", zero("ptwlv_usd").alias("ptwlv_usd"), zero("hfs_upb_usd").alias("hfs_upb_usd"),
        zero("pipeline_change_usd").alias("pipeline_change_usd"), change.alias("hedge_change_usd"),
        (zero("pipeline_change_usd") + change).alias("net_change_usd"),
        safe_div(zero("_short"), zero("ptwlv_usd") + zero("hfs_upb_usd")).alias("pt_coverage"))
