"""Do the feeds agree on what became of each lock and loan?"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import OPEN_STATUSES, TERMINAL_STATUSES, code
from ..functions.timeutil import as_date, day_end
from .book import history_rank, history_rows


def _records(df: DataFrame, feed: str, key: str, record: str, upb: str | None, **facts: Column) -> DataFrame:
    """A feed's rows as (feed, key, record_id, loan_id, upb) and facts that others are tested against."""
    fact = lambda name, kind: facts.get(name, F.lit(None)).cast(kind).alias(name)
    return df.select(
        F.lit(feed).alias("feed"), F.col(key).alias("key"), F.col(record).cast("string").alias("record_id"),
        (F.col("loan_id") if "loan_id" in df.columns else F.lit(None).cast("string")).alias("loan_id"),
        (F.col(upb) if upb else F.lit(None)).cast("decimal(18,2)").alias("upb"),
        fact("day", "date"), fact("open_draw", "boolean"), fact("ended", "boolean"), fact("revived", "boolean"))


def _tested(records: list[DataFrame], tests: dict[str, tuple[str, Column]]) -> DataFrame:
    """One row per record and failed test; a test sees the facts of all records with the same key."""
    rows = reduce(DataFrame.unionByName, records)
    # Records without a key match nothing, so each is by itself.
    same = Window.partitionBy("key", F.when(F.col("key").isNull(), F.col("record_id")))
    has = lambda feed: F.max(F.col("feed") == feed).over(same)
    seen = {"has_funding": has("funding"), "has_lock": has("lock"), "has_draw": has("draw"),
            "funded_on": F.min(F.when(F.col("feed") == "funding", F.col("day"))).over(same),
            "has_open_draw": F.coalesce(F.max("open_draw").over(same), F.lit(False)),
            "n_sales": F.count(F.when(F.col("feed") == "sale", 1)).over(same),
            "was_revived": F.coalesce(F.max("revived").over(same), F.lit(False))}
    failed = F.array_compact(F.array(*[F.when((F.col("feed") == feed) & test, F.lit(name)) for name, (feed, test) in tests.items()]))
    return (rows.withColumns(seen).select("record_id", "loan_id", "upb", F.explode(failed).alias("break_type"))
            .select("break_type", "record_id", "loan_id", "upb"))


def loan_lifecycle_breaks(locks: DataFrame, history: DataFrame, funded: DataFrame, draws: DataFrame, sales: DataFrame,
                          as_of) -> DataFrame:
    """One row per record that doesn't fit the other feeds, and kind of break.

    Records are brought together twice, by lock and by loan, and all tests read the same groups.  A lock is
    ``open_after_end`` if it is open at ``as_of`` though it had fallen out, expired or been sold before.
    """
    cutoff = F.lit(day_end(as_date(as_of)))
    h = history_rows(history).where(F.col("status_ts") < cutoff)
    ends = h.groupBy("lock_id").agg(F.max(history_rank(h))["status"].alias("last"),
                                    F.max(F.col("status").isin(*TERMINAL_STATUSES)).alias("had_end"))
    ended = code("status").isin("funded", "sold")
    by_lock = _tested([
        _records(locks, "lock", "lock_id", "lock_id", "original_upb", ended=ended, day=F.to_date("lock_ts")),
        _records(funded, "funding", "lock_id", "loan_id", "funded_upb"),
        _records(ends, "history", "lock_id", "lock_id", None, revived=F.col("last").isin(*OPEN_STATUSES) & F.col("had_end")),
    ], {
        "lock_without_funding": ("lock", F.col("ended") & ~F.col("has_funding")),
        "open_after_end": ("lock", (F.col("day") <= F.lit(as_date(as_of))) & F.col("was_revived")),
        "funding_without_lock": ("funding", ~F.col("has_lock")),
    })
    by_loan = _tested([
        _records(funded, "funding", "loan_id", "loan_id", "funded_upb", day=F.to_date("fund_ts")),
        _records(draws, "draw", "loan_id", "draw_id", "draw_upb", open_draw=F.col("repay_date").isNull()),
        _records(sales, "sale", "loan_id", "sale_id", "sold_upb", day=F.col("sale_date")),
    ], {
        "funding_without_draw": ("funding", ~F.col("has_draw")),
        "draw_without_funding": ("draw", ~F.col("has_funding")),
        "sale_without_funding": ("sale", ~F.col("has_funding")),
        "sale_before_funding": ("sale", F.col("day") < F.col("funded_on")),
        "sale_not_repaid": ("sale", F.col("has_open_draw")),
        "repeated_sale": ("sale", F.col("loan_id").isNotNull() & (F.col("n_sales") > 1)),
    })
    return by_lock.unionByName(by_loan)
