"""Daily P&L attribution of the lock book and the hedge.

Each lock's change in economics between consecutive snapshot dates is split into seven
components; the residual ties the bridge out.  All joins are keyed by (date, lock); the date
pairing itself is a handful of rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import OPEN_STATUSES, side, side_sign
from ..functions.ratios import safe_div

SIDE_VALUES = ["u", "p", "x", "b", "l", "econ"]
COMPONENTS = ["pnl_new_locks", "pnl_fallout", "pnl_fund_pt_stepup", "pnl_market", "pnl_pt_revision",
              "pnl_upb_change", "pnl_renego"]


def date_pairs(snapshots: DataFrame, period: str = "as_of_date") -> DataFrame:
    """(period, prev_date) for every snapshot period; prev is the latest earlier one with rows."""
    d = snapshots.select(period).distinct()
    # One row per date or print: an unpartitioned window over this tiny set is cheap.
    return d.withColumn("prev_date", F.lag(period).over(Window.orderBy(period)))


def lock_transitions(snapshots: DataFrame, funded: DataFrame, period: str = "as_of_date", seen: DataFrame | None = None) -> DataFrame:
    """Pair each lock on a snapshot date (or print) with the previous one and classify the move.

    ``snapshots`` carries the period column, lock_id, loan_id, status, channel, upb, pt,
    price_now_pts, borrower_buy_price and lock_net_price.  A lock seen only on the previous
    period is ``funded_out`` when its loan funded before the end of the current date (or by the
    current print), else ``fallout``.

    With ``seen``, the periods that have rows, a row of ``snapshots`` holds from ``run_from`` to ``run_to``.  A lock
    is then paired only where a row of it starts or has ended, as nothing changes in between.
    """
    first, last = (period, period) if seen is None else ("run_from", "run_to")
    pairs = F.broadcast(date_pairs(snapshots if seen is None else seen, period))
    pt_used = F.when(F.col("status") == "funded", F.lit(1.0)).otherwise(F.col("pt").cast("double"))

    side = F.struct(F.col("upb").cast("double").alias("u"), pt_used.alias("p"), F.col("price_now_pts").cast("double").alias("x"),
                    F.col("borrower_buy_price").cast("double").alias("b"), F.col("lock_net_price").cast("double").alias("l"),
                    F.col("status").alias("s"), F.col("channel").alias("ch"), F.col("loan_id").alias("loan"))
    # A lock's rows are looked at in order: dealt by lock they meet once, where a join would shuffle both of its sides.
    by_time = Window.partitionBy("lock_id").orderBy("_at")
    own = (snapshots.select(F.col(first).alias("_at"), F.col(last).alias("_until"), "lock_id", side.alias("_own"))
                    .withColumn("_before", F.lag(F.struct("_until", "_own")).over(by_time))
                    .withColumn("_after", F.lead("_at").over(by_time)))
    sides = lambda old, new: [F.col(f"{v}.{c}").alias(c + n) if v else F.lit(None).cast(t).alias(c + n)
                              for v, n in ((old, "0"), (new, "1")) for c, t in own.select("_own.*").dtypes]
    cur = (own.join(pairs.withColumnRenamed(period, "_at"), "_at", "left")
              .withColumn("_old", F.when(F.col("_before._until") == F.col("prev_date"), F.col("_before._own")))
              .select(F.col("_at").alias(period), "prev_date", "lock_id", *sides("_old", "_own"),
                      F.lit(None).cast("timestamp").alias("_fund_ts")))
    nxt = pairs.where(F.col("prev_date").isNotNull()).select(F.col("prev_date").alias("_until"), F.col(period).alias("_next"))
    fund = (funded.where(F.col("loan_id").isNotNull()).groupBy("loan_id")
                  .agg(F.min("fund_ts").alias("_fund_ts")))
    # Only locks that are gone on the next date are looked up among the fundings.
    gone = (own.join(nxt, "_until").where(~F.col("_after").eqNullSafe(F.col("_next")))
               .select(F.col("_next").alias(period), F.col("_until").alias("prev_date"), "lock_id", *sides("_own", None))
               .join(fund, F.col("loan0") == F.col("loan_id"), "left").drop("loan_id"))
    j = cur.unionByName(gone)
    for s in ("0", "1"):
        j = j.withColumn("econ" + s, F.col("u" + s) * F.col("p" + s) * (F.col("x" + s) - F.col("b" + s)) / 100.0)
    if dict(pairs.dtypes)[period] == "date":
        funded_by = F.col("_fund_ts") < F.to_timestamp(F.date_add(period, 1))
    else:
        funded_by = F.col("_fund_ts") <= F.col(period)
    only1, only0 = F.col("s0").isNull(), F.col("s1").isNull()
    cls = (F.when(only1 & (F.col("s1") == "funded"), "new_hfs")
            .when(only1, "new_lock")
            .when(only0 & F.coalesce(funded_by, F.lit(False)), "funded_out")
            .when(only0, "fallout")
            .when(F.col("s0").isin(*OPEN_STATUSES) & (F.col("s1") == "funded"), "funded_stay")
            .when((F.col("s0") == "funded") & (F.col("s1") == "funded"), "hfs_continuing")
            .otherwise("lock_continuing"))
    return j.select(period, "prev_date", "lock_id", F.coalesce("ch1", "ch0").alias("channel"),
                    cls.alias("transition_class"),
                    *[F.col(c + "0") for c in SIDE_VALUES], *[F.col(c + "1") for c in SIDE_VALUES])


def lock_bridge(transitions: DataFrame, period: str = "as_of_date") -> DataFrame:
    """Seven components per lock and date plus the residual that ties out the change in econ."""
    z = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in [v + s for v in SIDE_VALUES for s in "01"]}
    u0, p0, x0, b0, l0, e0 = (z[c + "0"] for c in SIDE_VALUES)
    u1, p1, x1, b1, l1, e1 = (z[c + "1"] for c in SIDE_VALUES)
    c = F.col("transition_class")
    new = c.isin("new_lock", "new_hfs")
    cont = c.isin("lock_continuing", "hfs_continuing")
    zero = F.lit(0.0)
    comp = {
        "pnl_new_locks": F.when(new, e1).otherwise(zero),
        "pnl_fallout": F.when(c == "fallout", -e0).otherwise(zero),
        "pnl_fund_pt_stepup": F.when(c == "funded_stay", u0 * (1 - p0) * (x0 - b0) / 100.0).otherwise(zero),
        "pnl_market": F.when(cont | (c == "funded_stay"), u0 * p0 * (x1 - x0) / 100.0).otherwise(zero),
        "pnl_pt_revision": F.when(c == "lock_continuing", u0 * (p1 - p0) * (x1 - b1) / 100.0).otherwise(zero),
        "pnl_upb_change": F.when(cont, (u1 - u0) * p1 * (x1 - b1) / 100.0).otherwise(zero),
        "pnl_renego": F.when((cont | (c == "funded_stay")) & ((b0 != b1) | (l0 != l1)),
                             u1 * p1 * (b0 - b1) / 100.0).otherwise(zero),
    }
    d = e1 - e0
    resid = d - sum(comp.values(), F.lit(0.0))
    return transitions.select(
        period, "lock_id", "channel", "transition_class", e0.alias("econ0"), e1.alias("econ1"),
        d.alias("d_econ"), *[v.alias(k) for k, v in comp.items()], resid.alias("pnl_residual"),
        F.when(c == "funded_out", resid).otherwise(zero).alias("residual_funded_out"))


def pairoff_pnl(trades: DataFrame) -> DataFrame:
    """Realized cash per pair-off date: sign * notional * (trade - cover) / 100."""
    t = trades.where(F.col("pairoff_ts").isNotNull() & F.col("pairoff_price_pts").isNotNull())
    cash = (side_sign(side("side")) * F.col("notional").cast("double")
            * (F.col("price_pts") - F.col("pairoff_price_pts")).cast("double") / 100.0)
    return (t.groupBy(F.to_date("pairoff_ts").alias("pairoff_date"))
             .agg(F.count(F.lit(1)).alias("n_trades"), F.sum(cash).alias("pairoff_usd")))


def hedge_pnl_daily(rollup: DataFrame, pairoffs: DataFrame) -> DataFrame:
    """Change in hedge MTM since the previous position date plus pair-off cash booked to the date.

    Cash dated between two position dates moves to the later one.  Both inputs are one row per
    calendar day, so the range join between them is small.
    """
    d = (rollup.select("as_of_date", "hedge_mtm_usd")
               .withColumn("prev_date", F.lag("as_of_date").over(Window.orderBy("as_of_date")))
               .withColumn("prev_mtm", F.lag("hedge_mtm_usd").over(Window.orderBy("as_of_date")))
               .where(F.col("prev_date").isNotNull()))
    cash = (d.select("as_of_date", "prev_date")
             .join(pairoffs, (F.col("pairoff_date") > F.col("prev_date")) & (F.col("pairoff_date") <= F.col("as_of_date")))
             .groupBy("as_of_date").agg(F.sum("pairoff_usd").alias("pairoff_usd")))
    out = d.join(cash, "as_of_date", "left")
    dm = F.coalesce(F.col("hedge_mtm_usd"), F.lit(0.0)) - F.coalesce(F.col("prev_mtm"), F.lit(0.0))
    po = F.coalesce(F.col("pairoff_usd"), F.lit(0.0))
    return out.select("as_of_date", "prev_date", dm.alias("d_hedge_mtm_usd"), po.alias("pairoff_usd"),
                      (dm + po).alias("hedge_pnl_usd"))


def _waterfall_sums(extra=()):
    cols = ["d_econ", *COMPONENTS, "pnl_residual", *extra]
    return [F.sum("econ0").alias("econ_sod"), F.sum("econ1").alias("econ_eod"),
            *[F.sum(c).alias(c) for c in cols]]


def attribution_daily(bridge: DataFrame, hedge: DataFrame) -> DataFrame:
    """Daily waterfall with hedge P&L, net desk P&L and the hedge offset ratio."""
    s = bridge.groupBy("as_of_date").agg(*_waterfall_sums(["residual_funded_out"]))
    j = s.join(hedge.select("as_of_date", "hedge_pnl_usd"), "as_of_date", "left")
    h = F.col("hedge_pnl_usd")
    return j.select("*", (F.col("d_econ") + h).alias("net_desk_pnl_usd"),
                    safe_div(-h, F.col("pnl_market") + F.col("pnl_pt_revision")).alias("hedge_offset_ratio"))


def attribution_by_channel(bridge: DataFrame) -> DataFrame:
    """Waterfall per date and channel (no hedge)."""
    return bridge.groupBy("as_of_date", "channel").agg(*_waterfall_sums())
