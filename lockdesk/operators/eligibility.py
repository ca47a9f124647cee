"""Credit and collateral captures: lock-time labels, snapshot labels, LLPA replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.codes import code
from ..functions.timeutil import as_date, day_end


def note_family(c) -> F.Column:
    return (F.when(c.contains("_IO"), "interest_only").when(c.contains("_BD"), "buydown")
             .when(c.startswith("ARM_"), "arm").otherwise("fixed"))


def lock_eligibility(eligibility: DataFrame) -> DataFrame:
    """Lock-time rows, one per lock, with note family, multi-unit and owner-occupied labels."""
    e = (eligibility.withColumn("event_type", code("event_type")).where(F.col("event_type") == "lock")
                    .dropDuplicates(["lock_id"]))
    return e.select("lock_id", "loan_id", "as_of_date", F.trim("note_structure").alias("note_structure"),
                    note_family(F.trim("note_structure")).alias("note_family"),
                    code("property_type").alias("property_type"),
                    (code("property_type") == "2_4_unit").alias("is_multi_unit"),
                    code("occupancy").alias("occupancy"), (code("occupancy") == "primary").alias("is_owner_occupied"),
                    "fico", "ltv", "llpa_pts")


def snapshot_with_note(snapshots: DataFrame, lock_elig: DataFrame) -> DataFrame:
    """Snapshot rows labelled with the note structure, property and occupancy captured at lock."""
    labels = lock_elig.select("lock_id", "note_structure", "note_family", "property_type",
                              F.col("occupancy").alias("_elig_occupancy"))
    return (snapshots.drop("occupancy").join(labels, "lock_id", "left")
                     .withColumnRenamed("_elig_occupancy", "occupancy"))


def llpa_replay(eligibility: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Recent locks' FICO and LTV at lock beside the loan's latest capture; nothing is repriced."""
    a = as_date(as_of)
    locks = lock_eligibility(eligibility).where(
        (F.col("as_of_date") > F.lit(a - dt.timedelta(days=days))) & (F.col("as_of_date") <= F.lit(a)))
    e = eligibility.withColumn("event_type", code("event_type")).where(F.col("as_of_ts") < F.lit(day_end(a)))
    rank = F.array_position(F.array(F.lit("lock"), F.lit("fund"), F.lit("sale")), F.col("event_type"))
    cur = (e.groupBy("loan_id").agg(F.max(F.struct(F.col("as_of_ts"), rank.alias("r"), F.col("fico"), F.col("ltv"))).alias("c"))
            .select("loan_id", F.col("c.fico").alias("fico_current"), F.col("c.ltv").alias("ltv_current")))
    j = locks.join(cur, "loan_id", "left")
    return j.select("lock_id", "loan_id", F.col("fico").alias("fico_at_lock"), F.col("ltv").alias("ltv_at_lock"),
                    "llpa_pts", "fico_current", "ltv_current",
                    (~F.col("fico").eqNullSafe(F.col("fico_current"))).alias("fico_changed"),
                    (~F.col("ltv").eqNullSafe(F.col("ltv_current"))).alias("ltv_changed"))
