"""Month-end close of the lock book, and how long locks take to fund or fall out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import FALLOUT_STATUSES, OPEN_STATUSES, code
from ..functions.timeutil import as_date, day_end
from .book import lock_states

USD = "decimal(28,2)"


def monthly_rollforward(locks: DataFrame, history: DataFrame, first_month, last_month) -> DataFrame:
    """Opening to closing balance of open and of funded, unsold locks per month and channel.

    A lock's status is read on month ends only: its unbroken runs of days give at most one row a month, and each
    row is compared with the one before.  What no flow explains, such as changed balances, is ``*_other``.
    """
    first, last = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    ends = Periods(first - dt.timedelta(days=1), (last + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1))
    runs = lock_states(locks, history, ends, as_runs=True)
    # The month ends of a run: the days before the firsts of months from the day after its start on.
    opens = F.trunc(F.add_months(F.col("run_from"), 1), "month")
    stops = F.trunc(F.date_add("run_to", 1), "month")
    at = (runs.where(opens <= stops)
              .select("lock_id", "channel", "status", F.col("upb").cast(USD).alias("upb"),
                      F.explode(F.sequence(opens, stops, F.expr("INTERVAL 1 MONTH"))).alias("_next"))
              .withColumn("month", F.add_months("_next", -1)))
    w = Window.partitionBy("lock_id").orderBy("month")
    pair = (at.withColumn("was", F.lag("status").over(w)).withColumn("had", F.lag("upb").over(w))
              .withColumn("absent", F.lag("month").over(w).isNull()).where(F.col("month") >= F.lit(first)))
    is_open, was_open = F.col("status").isin(*OPEN_STATUSES), F.col("was").isin(*OPEN_STATUSES)
    fresh = F.col("absent") | was_open
    total = lambda cond, upb="upb": F.coalesce(F.sum(F.when(cond, F.col(upb))), F.lit(0)).cast(USD)
    g = pair.groupBy("month", "channel").agg(
        total(was_open, "had").alias("open_start"), total(F.col("absent")).alias("new_locks"),
        total(F.col("status").isin(*FALLOUT_STATUSES) & fresh).alias("fallout"),
        total(F.col("status").isin("funded", "sold") & fresh).alias("fundings"), total(is_open).alias("open_end"),
        total(F.col("was") == "funded", "had").alias("hfs_start"),
        total((F.col("status") == "sold") & (F.col("absent") | ~F.col("was").eqNullSafe("sold"))).alias("sales"),
        total(F.col("status") == "funded").alias("hfs_end"))
    open_other = F.expr("open_end - open_start - new_locks + fallout + fundings").cast(USD)
    hfs_other = F.expr("hfs_end - hfs_start - fundings + sales").cast(USD)
    return g.select("month", "channel", "open_start", "new_locks", "fallout", "fundings", open_other.alias("open_other"),
                    "open_end", "hfs_start", "sales", hfs_other.alias("hfs_other"), "hfs_end")


def lock_durations(locks: DataFrame, history: DataFrame, funded: DataFrame, as_of) -> DataFrame:
    """(lock_id, channel, days, ending) as known at the end of ``as_of``: funded, fallout, or null while open."""
    a = as_date(as_of)
    cutoff = F.lit(day_end(a))
    fund = funded.where(F.col("fund_ts") < cutoff).groupBy("lock_id").agg(F.to_date(F.min("fund_ts")).alias("funded_on"))
    out = (history.where((F.col("status_ts") < cutoff) & code("status").isin(*FALLOUT_STATUSES))
                  .groupBy("lock_id").agg(F.to_date(F.min("status_ts")).alias("fell_on")))
    j = (locks.where(F.col("lock_ts") < cutoff).select("lock_id", code("channel").alias("channel"), F.to_date("lock_ts").alias("locked_on"))
              .join(fund, "lock_id", "left").join(out, "lock_id", "left"))
    ending = (F.when(F.col("funded_on") <= F.coalesce("fell_on", "funded_on"), "funded")
               .when(F.col("fell_on").isNotNull(), "fallout"))
    until = F.coalesce(F.least("funded_on", "fell_on"), F.lit(a))
    return j.select("lock_id", "channel", F.greatest(F.datediff(until, "locked_on"), F.lit(0)).alias("days"), ending.alias("ending"))


def funding_curve(durations: DataFrame) -> DataFrame:
    """Shares of locks still open, funded and fallen out by day since lock, per channel.

    Locks are counted per channel and length first; all else works on these counts.  A lock that is still open
    leaves the ones at risk when it is no longer watched, and so doesn't count as a lock that stays open for good.
    """
    counts = durations.groupBy("channel", F.col("days").alias("day")).agg(
        F.count("*").alias("n"), F.count(F.when(F.col("ending") == "funded", 1)).alias("n_funded"),
        F.count(F.when(F.col("ending") == "fallout", 1)).alias("n_fallout"))
    # A length also stands for the days without an ending since the length before it.
    before = F.coalesce(F.lag("day").over(Window.partitionBy("channel").orderBy("day")), F.lit(-1))
    last = lambda c: F.when(F.col("day") == F.col("length"), F.col(c)).otherwise(F.lit(0)).alias(c)
    daily = (counts.withColumn("_before", before)
                   .select("channel", F.col("day").alias("length"), "n", "n_funded", "n_fallout",
                           F.explode(F.sequence(F.col("_before") + 1, F.col("day"))).alias("day"))
                   .select("channel", "day", last("n"), last("n_funded"), last("n_fallout")))
    w = Window.partitionBy("channel").orderBy("day")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("n").over(w.rowsBetween(0, Window.unboundedFollowing))
    ended = F.col("n_funded") + F.col("n_fallout")
    kept = (daily.withColumn("at_risk", at_risk)
                 .withColumn("open_share", F.product(1 - ended / F.col("at_risk")).over(so_far))
                 .withColumn("_open", F.coalesce(F.lag("open_share").over(w), F.lit(1.0))))
    share = lambda c: F.sum(F.col("_open") * F.col(c) / F.col("at_risk")).over(so_far)
    return kept.select("channel", "day", "at_risk", "n_funded", "n_fallout", "open_share",
                       share("n_funded").alias("funded_share"), share("n_fallout").alias("fallout_share"))
