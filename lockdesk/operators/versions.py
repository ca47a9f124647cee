"""Type-2 versions (half-open effective ranges) of loan attributes and facility terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.codes import code


def _changed(cols: list[str], w) -> Column:
    """True when any tracked column differs from the previous row (null against value differs)."""
    diff = None
    for c in cols:
        d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
        diff = d if diff is None else diff | d
    return F.lag(F.lit(1)).over(w).isNull() | diff


def scd2_versions(rows: DataFrame, key: str, order: list[Column], tracked: list[str], from_col: str) -> DataFrame:
    """Collapse ordered change rows into versions: ``key, version_no, tracked..., effective_from,
    effective_to, is_current``.  The window runs per key over that key's captures only."""
    w = Window.partitionBy(key).orderBy(*order)
    starts = (rows.withColumn("_start", _changed(tracked, w))
                  .where(F.col("_start"))
                  .withColumn("version_no", F.row_number().over(w).cast("int")))
    wv = Window.partitionBy(key).orderBy("version_no")
    return (starts.withColumn("effective_from", F.col(from_col))
                  .withColumn("effective_to", F.lead("effective_from").over(wv))
                  .withColumn("is_current", F.lead("version_no").over(wv).isNull())
                  .select(key, "version_no", *tracked, "effective_from", "effective_to", "is_current"))


EVENT_ORDER = ("lock", "fund", "sale")


def loan_attribute_versions(eligibility: DataFrame) -> DataFrame:
    """Versions of each loan's FICO and LTV from its lock, fund and sale captures."""
    e = eligibility.withColumn("event_type", code("event_type")).dropDuplicates(["event_type", "lock_id"])
    rank = F.array_position(F.array(*[F.lit(x) for x in EVENT_ORDER]), F.col("event_type"))
    return scd2_versions(e, "loan_id", [F.col("as_of_ts"), rank, F.col("lock_id")], ["fico", "ltv"], "as_of_date")


def credit_line_versions(terms: DataFrame) -> DataFrame:
    """Versions of warehouse facility terms; unchanged re-statements extend the version."""
    t = terms.withColumn("facility", F.trim("facility")).distinct()
    v = scd2_versions(t, "facility", [F.col("effective_from")],
                      ["committed_capacity", "advance_rate", "spread_bps"], "effective_from")
    return v.select("facility", "effective_from", "effective_to", "committed_capacity", "advance_rate",
                    "spread_bps", "is_current")
