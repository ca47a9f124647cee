"""Samples of a bounded size, and joins whose small side is broadcast only if its size is known to allow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize


def join_small(rows: DataFrame, small: DataFrame, key: str, most: int = 200_000, salts: int = 32, size: str = "count(*)") -> DataFrame:
    """``rows`` left-joined to ``small``, which has one row a key.

    ``small`` is written first.  Up to ``most`` rows it is broadcast; ``size`` counts otherwise where rows hold arrays.  Beyond, both sides are
    shuffled; rows of one key are then dealt to ``salts`` tasks, so that a hot key doesn't wait for one.
    """
    small = materialize(small)
    if (small.selectExpr(size).first()[0] or 0) <= most:
        return rows.join(F.broadcast(small), key, "left")
    salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    dealt = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)).cast("int"))
    return dealt.join(small.withColumn("_salt", salt), [key, "_salt"], "left").drop("_salt")


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, all if there are no more, picked by a hash of ``key``.

    Rows are thinned out by the hash before they are ranked, so that tasks return about twice as many together.
    """
    order = F.xxhash64(F.lit(11), key)
    thin = max(1, rows.count() // (2 * most))
    return rows.where(F.pmod(order, F.lit(thin)) == 0).orderBy(order, key).limit(most)
