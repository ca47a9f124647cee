"""Quality gates of the nightly snapshot and the run verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import OPEN_STATUSES
from ..functions.ratios import safe_div
from ..settings import DEFAULTS, DeskSettings

GATE_COLUMNS = ["as_of_date", "gate", "severity", "passed", "observed"]


def snapshot_gates(spark: SparkSession, snapshots: DataFrame, daily: DataFrame, rollup: DataFrame,
                   spine: Periods, settings: DeskSettings = DEFAULTS) -> DataFrame:
    """Six gate rows per spine date, including dates without any snapshot row.

    FAIL gates: no rows, default-PT share, non-positive UPB, PT out of range, PTWLV shock on the
    previous calendar day.  WARN gate: PT coverage outside the policy band.
    """
    days = F.broadcast(spine.frame(spark, "as_of_date"))
    is_open = F.col("status").isin(*OPEN_STATUSES)
    stats = snapshots.groupBy("as_of_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(is_open, 1)).alias("n_open"),
        F.count(F.when(is_open & (F.col("pt_source") == "default"), 1)).alias("n_default"),
        F.count(F.when(F.col("upb").isNull() | (F.col("upb") <= 0), 1)).alias("n_bad_upb"),
        F.count(F.when((F.col("pt") < settings.pt_floor) | (F.col("pt") > 1.0), 1)).alias("n_bad_pt"))
    dp = daily.select("as_of_date", "ptwlv_usd")
    prev = dp.select(F.date_add("as_of_date", 1).alias("as_of_date"), F.col("ptwlv_usd").alias("prev_ptwlv"))
    cov = rollup.select("as_of_date", "pt_coverage")
    j = days.join(stats, "as_of_date", "left").join(dp, "as_of_date", "left").join(prev, "as_of_date", "left") \
            .join(cov, "as_of_date", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("double")
    share = F.coalesce(safe_div(F.col("n_default"), F.col("n_open")), F.lit(0.0))
    shock = safe_div(F.abs(F.coalesce(F.col("ptwlv_usd"), F.lit(0.0)) - F.col("prev_ptwlv")), F.col("prev_ptwlv"))
    cov_c = F.col("pt_coverage")

    def g(name, sev, passed, observed):
        return F.struct(F.lit(name).alias("gate"), F.lit(sev).alias("severity"), passed.alias("passed"),
                        observed.cast("double").alias("observed"))
    gates = F.array(
        g("no_rows", "FAIL", n_rows > 0, n_rows),
        g("default_pt_share", "FAIL", share < settings.gate_default_pt_share, share),
        g("nonpositive_upb", "FAIL", F.coalesce(F.col("n_bad_upb"), F.lit(0)) == 0, F.coalesce(F.col("n_bad_upb"), F.lit(0))),
        g("pt_out_of_range", "FAIL", F.coalesce(F.col("n_bad_pt"), F.lit(0)) == 0, F.coalesce(F.col("n_bad_pt"), F.lit(0))),
        g("ptwlv_shock", "FAIL", F.coalesce(shock < settings.gate_ptwlv_shock, F.lit(True)), shock),
        g("pt_coverage_band", "WARN", F.coalesce((cov_c >= settings.coverage_low) & (cov_c <= settings.coverage_high), F.lit(False)), cov_c))
    return j.select("as_of_date", F.explode(gates).alias("g")).select("as_of_date", "g.*")


def gate_verdict(audit: DataFrame) -> DataFrame:
    """Verdict of the latest run in an audit log (by run timestamp, never by id).

    FAIL on any failed FAIL gate or when the run logged no gates; WARN on failed WARN gates.
    """
    gates = audit.where(F.col("step") == "gate")
    runs = audit.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    # Runs are few (one per night); the latest is picked from that small set.
    latest = runs.select(F.max_by("run_id", "run_ts").alias("run_id"), F.max("run_ts").alias("run_ts"))
    g = latest.join(gates.drop("run_ts"), "run_id", "left")
    out = g.groupBy("run_id", "run_ts").agg(
        F.count("gate").alias("n_gates"),
        F.count(F.when((F.col("severity") == "FAIL") & ~F.col("passed"), 1)).alias("n_fail"),
        F.count(F.when((F.col("severity") == "WARN") & ~F.col("passed"), 1)).alias("n_warn"))
    verdict = (F.when((F.col("n_fail") > 0) | (F.col("n_gates") == 0), "FAIL")
                .when(F.col("n_warn") > 0, "WARN").otherwise("PASS"))
    return out.select("run_ts", "n_gates", "n_fail", "n_warn", verdict.alias("verdict"))


def run_verdict(gates: DataFrame) -> DataFrame:
    """The gates of one run, each carrying the run's verdict."""
    w = Window.partitionBy()
    n_fail = F.count(F.when((F.col("severity") == "FAIL") & ~F.col("passed"), 1)).over(w)
    n_warn = F.count(F.when((F.col("severity") == "WARN") & ~F.col("passed"), 1)).over(w)
    v = F.when(n_fail > 0, "FAIL").when(n_warn > 0, "WARN").otherwise("PASS")
    return gates.withColumn("run_verdict", v)
