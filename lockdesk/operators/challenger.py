"""A challenger to the pull-through grid: the chance to fund, learned from how open locks went on before.

An open lock is described by its status, how long it has had it, the price move and the time to expiry.  Of past
locks that looked the same, the share that funded within the horizon is its chance.  Rare descriptions lean on the
broader ones that they are part of.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.asof import Periods
from .book import lock_states, with_price_move

# From broad to narrow.
TRAITS = ["status", "waited", "itm_bucket", "expires"]


def described(book: DataFrame, day: str) -> DataFrame:
    """``book`` with the traits of each lock on ``day``; a trait that isn't known has a value of its own."""
    since = F.datediff(day, F.to_date(F.coalesce("status_ts", "lock_ts")))
    left = F.datediff(F.to_date("expire_ts"), day)
    step = lambda days, width, low, high: F.coalesce(F.greatest(F.lit(low), F.least(F.lit(high), F.floor(days / width))), F.lit(99)).cast("int")
    return book.withColumns({"status": F.coalesce("status", F.lit("")), "waited": step(since, 5, 0, 12),
                             "itm_bucket": F.coalesce("itm_bucket", F.lit("")), "expires": step(left, 15, -4, 3)})


def track_record(locks: DataFrame, history: DataFrame, funded: DataFrame, dates: list[dt.date], horizon_days: int = 63,
                 memory_days: int = 182) -> DataFrame:
    """Per forecast date and description, how many past open locks there were and how many funded.

    Books are looked at every 7 days, as they were on that day, if their horizon had passed by the forecast date;
    nothing that happened later enters.  Each book is counted once, however many forecasts use it.
    """
    uses = [(d, d - dt.timedelta(days=back)) for d in dates for back in range(horizon_days, memory_days + 1, 7)]
    days = sorted({seen for _, seen in uses})
    runs = with_price_move(lock_states(locks, history, Periods(days[0], days[-1]), open_only=True, as_runs=True)).where("status <> 'funded'")
    seen = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: (d >= F.col("run_from")) & (d <= F.col("run_to")))
    fund = funded.groupBy("lock_id").agg(F.to_date(F.min("fund_ts")).alias("funded_on"))
    past = described(runs.withColumn("seen_on", F.explode(seen)), "seen_on").join(fund, "lock_id", "left")
    hit = F.col("funded_on") <= F.date_add("seen_on", horizon_days)
    counts = past.groupBy("seen_on", *TRAITS).agg(F.count("*").alias("n"), F.count(F.when(hit, 1)).alias("n_funded"))
    used = locks.sparkSession.createDataFrame(uses, "forecast_date date, seen_on date")
    return counts.join(F.broadcast(used), "seen_on").groupBy("forecast_date", *TRAITS).agg(
        F.sum("n").alias("n"), F.sum("n_funded").alias("n_funded"))


def chances(record: DataFrame, books: DataFrame, weight: float = 20.0, low: float = 0.05, high: float = 0.99) -> DataFrame:
    """``books`` (forecast_date, traits and more) with ``pt_model``, also for descriptions never seen before.

    Each description starts from the chance of the broader one, which counts as ``weight`` locks.
    """
    asked = books.select("forecast_date", *TRAITS).distinct().select("*", F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("n_funded"))
    cells = record.unionByName(asked).groupBy("forecast_date", *TRAITS).agg(F.sum("n").alias("n"), F.sum("n_funded").alias("n_funded"))
    chance = F.lit(0.5)
    for depth in range(len(TRAITS) + 1):
        w = Window.partitionBy("forecast_date", *TRAITS[:depth])
        cells = cells.withColumn("_chance", (F.sum("n_funded").over(w) + weight * chance) / (F.sum("n").over(w) + weight))
        chance = F.col("_chance")
    model = cells.select("forecast_date", *TRAITS, F.greatest(F.lit(low), F.least(F.lit(high), chance)).alias("pt_model"))
    return books.join(model, ["forecast_date", *TRAITS], "left")
