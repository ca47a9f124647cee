"""The nightly desk run and the other table-maintaining jobs.

Every job writes through ``Store`` (partition replacement on Parquet), so a rerun with the same
inputs and parameters leaves identical tables, dates outside the run's spine stay frozen and a
spine date that lost all its rows is cleared.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.asof import Periods
from ..functions.codes import CHANNELS, EVENT_TYPES, PURPOSES, SIDES, STATUS_ORDER, code, side
from ..functions.timeutil import as_date, date_range
from ..operators import attribution as attr
from ..operators import book, gates, macro, position, pullthrough
from ..settings import DEFAULTS

from ..sources.store import Store, fresh_root, materialize, path_exists
from ..sources.tables import Feeds, feed_path
from .common import AS_OF, feeds, snapshots, spine

log = logging.getLogger("lockdesk.nightly")

SNAPSHOT_TABLE = "lock_snapshot_daily"
SNAPSHOT_COLUMNS = book.RISK_COLUMNS + ["loan_id", "price_now_pts", "borrower_buy_price", "lock_net_price"]
AUDIT_SCHEMA = ("run_id string, run_ts timestamp, run_as_of date, step string, as_of_date date, gate string, "
                "severity string, passed boolean, observed double, status string, row_count bigint, note string, restate_from date")


class GateFailure(RuntimeError):
    """Raised after logging when a run's gates fail."""


def require_inputs(spark: SparkSession, base: str, names=("rate_locks", "lock_status_history", "funded_loans")) -> None:
    """Fail fast when a model input is missing."""
    missing = [n for n in names if not path_exists(spark, feed_path(base, n))]
    if missing:
        raise FileNotFoundError(f"missing inputs under {base}: {', '.join(missing)}")


def _store(spark, store_root, job):
    return Store(spark, store_root or fresh_root(spark, job))


def fit_and_store_grid(spark: SparkSession, f: Feeds, store: Store, as_of, audit: RunLog | None = None) -> DataFrame:
    """Write the grid and beta partitions dated as_of (other dates untouched); return the stored grid."""
    a = as_date(as_of)
    # Built once, for the grid's five levels and the betas.
    res = materialize(pullthrough.pt_resolved_locks(f.rate_locks, f.lock_status_history, f.funded_loans, a))
    cells = materialize(pullthrough.pt_cells(res))

    def publish(step: str, table: str, rows: DataFrame) -> None:
        write = lambda: store.replace_partitions(table, rows, "as_of_date", [a])
        audit.step(step, write) if audit else write()

    publish("pt_grid", "ref_pullthrough_forecast", pullthrough.pt_grid(pullthrough.pt_shrink(cells), cells, a))
    publish("pt_beta", "ref_pullthrough_beta", pullthrough.pt_beta(res, a))
    return store.read("ref_pullthrough_forecast").where(F.col("as_of_date") == F.lit(a))


def pt_model_fit(spark: SparkSession, base: str, as_of=AS_OF, store_root: str | None = None) -> DataFrame:
    """Nightly model task: check inputs, then publish the dated grid and per-channel betas."""
    require_inputs(spark, base)
    store = _store(spark, store_root, "pt_model_fit")
    g = fit_and_store_grid(spark, feeds(spark, base), store, as_of)
    return g.select("as_of_date", *pullthrough.LEAF_KEYS, "n_locks", "pt_raw", "pt_parent", "pt_forecast")


def merge_snapshots(store: Store, staged: DataFrame, spine_dates: list) -> DataFrame:
    """Upsert snapshot rows on (date, lock) for the spine; unmatched spine rows go, older dates stay."""
    store.replace_partitions(SNAPSHOT_TABLE, staged, "as_of_date", list(spine_dates))
    return store.read(SNAPSHOT_TABLE)


def _audit_rows(spark, gate_rows: DataFrame, run_id: str, run_ts: dt.datetime, as_of: dt.date,
                restate_from: dt.date | None = None) -> DataFrame:
    """Gate rows as audit rows; the row count is that of the date's snapshot."""
    return gate_rows.select(
        F.lit(run_id).alias("run_id"), F.lit(run_ts).cast("timestamp").alias("run_ts"),
        F.lit(as_of).cast("date").alias("run_as_of"), F.lit("gate").alias("step"), "as_of_date", "gate", "severity",
        "passed", "observed", F.when(F.col("passed"), "PASS").otherwise(F.col("severity")).alias("status"),
        F.max(F.when(F.col("gate") == "no_rows", F.col("observed"))).over(Window.partitionBy("as_of_date"))
        .cast("bigint").alias("row_count"),
        F.concat(F.col("gate"), F.lit(": observed "), F.coalesce(F.col("observed").cast("string"), F.lit("nothing"))).alias("note"),
        F.lit(restate_from).cast("date").alias("restate_from"))


def _step_row(spark, run_id, run_ts, as_of, step, status, rows, note, restate_from=None):
    return spark.createDataFrame([(run_id, run_ts, as_of, step, None, None, None, None, None, status, rows, note, restate_from)],
                                 AUDIT_SCHEMA)


class RunLog:
    """Writes a row to the audit table for each step of a run, also for one that fails."""

    def __init__(self, store: Store, run_id: str, run_ts: dt.datetime, as_of: dt.date, sp: Periods):
        self.store, self.run, self.spine = store, (run_id, run_ts, as_of), sp

    def step(self, name: str, work: Callable[[], DataFrame]) -> None:
        """Do the work, whose result is the rows it has written, and log their number."""
        log_row = lambda status, n, note: self.store.append("cm_job_audit", _step_row(
            self.store.spark, *self.run, name, status, n, note, self.spine.start))
        try:
            n = work().count()
        except Exception as e:
            log_row("ERROR", None, f"{type(e).__name__}: {e}"[:1000])
            raise
        log_row("OK", n, f"{self.spine.start} to {self.spine.end}")


def run_audit(store: Store) -> DataFrame:
    """What each reported step and each gate of every logged run did."""
    step = F.when(F.col("step") == "gate", F.concat(F.lit("gate_"), F.col("gate"))).otherwise(F.col("step"))
    return store.read("cm_job_audit").where(~F.col("step").isin("verdict", "lock_bridge")).select(
        "run_as_of", "restate_from", "run_id", step.alias("step"), F.col("as_of_date").alias("checked_date"), "status", "row_count",
        F.col("note").alias("notes"))


def nightly_run_audit(spark: SparkSession, base: str, days=(AS_OF - dt.timedelta(days=1), AS_OF),
                      restate_days: int = DEFAULTS.restate_days, store_root: str | None = None) -> DataFrame:
    """The audit log of successive nightly runs; failed gates stop a run, but not the next one."""
    root = store_root or fresh_root(spark, "nightly_audit")
    for d in days:
        try:
            nightly_snapshot_run(spark, base, d, restate_days, root)
        except GateFailure as e:
            log.warning("%s", e)
    return run_audit(Store(spark, root))


def evaluate_gates(spark: SparkSession, store: Store, snaps: DataFrame, rollup: DataFrame, sp: Periods,
                   run_id: str, run_ts: dt.datetime, as_of: dt.date, raise_on_fail: bool = True) -> DataFrame:
    """Gate the spine, append the gate rows to the audit log, report WARNs and raise on FAIL."""
    g = gates.snapshot_gates(spark, snaps, position.daily_position(snaps), rollup, sp)
    store.append("cm_job_audit", _audit_rows(spark, g, run_id, run_ts, as_of, sp.start))
    logged = store.read("cm_job_audit").where(F.col("run_id") == run_id).where(F.col("step") == "gate")
    result = gates.run_verdict(logged.select(*gates.GATE_COLUMNS))
    counts = {r["severity"]: r["n"] for r in logged.where(~F.col("passed")).groupBy("severity")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    n_gates = logged.count()
    verdict = "FAIL" if counts.get("FAIL") or n_gates == 0 else ("WARN" if counts.get("WARN") else "PASS")
    store.append("cm_job_audit", _step_row(spark, run_id, run_ts, as_of, "verdict", verdict, n_gates,
                                           f"fail={counts.get('FAIL', 0)} warn={counts.get('WARN', 0)}", sp.start))
    if verdict == "WARN":
        for r in logged.where(~F.col("passed") & (F.col("severity") == "WARN")).select("as_of_date", "gate").collect():
            log.warning("gate %s warned on %s", r["gate"], r["as_of_date"])
    if verdict == "FAIL" and raise_on_fail:
        raise GateFailure(f"run {run_id}: {counts.get('FAIL', 0)} failed gates out of {n_gates}")
    return result.withColumn("run_verdict", F.lit(verdict))


def nightly_snapshot_run(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days,
                         store_root: str | None = None, run_id: str | None = None, run_ts=None,
                         raise_on_fail: bool = True) -> DataFrame:
    """Fit the grid, restate the spine's snapshots, rebuild position and attribution, gate the run.

    Returns the stored snapshot rows of the spine after the run.
    """
    require_inputs(spark, base)
    a = as_date(as_of)
    run_id = run_id or uuid.uuid4().hex
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    store = _store(spark, store_root, "nightly")
    f = feeds(spark, base)
    sp = spine(a, restate_days)
    days = sp.values()

    audit = RunLog(store, run_id, run_ts, a, sp)

    def publish(step: str, table: str, rows: DataFrame) -> None:
        """Replace the spine's dates of a table and log the step."""
        audit.step(step, lambda: store.replace_partitions(table, rows, "as_of_date", days))

    grid = fit_and_store_grid(spark, f, store, a, audit)
    publish("lock_snapshots", SNAPSHOT_TABLE, snapshots(f, sp, grid).select(*SNAPSHOT_COLUMNS))
    stored = store.read(SNAPSHOT_TABLE)
    spine_rows = stored.where(F.col("as_of_date").between(sp.start, sp.end))
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    pbc = position.position_by_coupon(spine_rows, lots)
    publish("position_by_coupon", "fact_position_daily", pbc)
    rollup = position.position_rollup(store.read("fact_position_daily").where(F.col("as_of_date").between(sp.start, sp.end)))
    publish("position_rollup", "cm_daily_position", rollup)
    # The bridge of the first spine date needs the latest stored snapshot before it.
    prior = stored.where(F.col("as_of_date") < F.lit(sp.start)).agg(F.max("as_of_date")).first()[0]
    lo = prior or sp.start
    window_rows = stored.where(F.col("as_of_date").between(lo, sp.end))
    bridge = attr.lock_bridge(attr.lock_transitions(window_rows, f.funded_loans))
    publish("lock_bridge", "pnl_lock_bridge", bridge)
    roll_all = store.read("cm_daily_position").where(F.col("as_of_date").between(lo, sp.end))
    hedge = attr.hedge_pnl_daily(roll_all, attr.pairoff_pnl(f.hedge_trades))
    daily_attr = attr.attribution_daily(store.read("pnl_lock_bridge").where(F.col("as_of_date").between(sp.start, sp.end)), hedge)
    publish("attribution_daily", "pnl_attribution_daily", daily_attr)
    evaluate_gates(spark, store, spine_rows, store.read("cm_daily_position").where(F.col("as_of_date").between(sp.start, sp.end)),
                   sp, run_id, run_ts, a, raise_on_fail)
    return store.read(SNAPSHOT_TABLE).where(F.col("as_of_date").between(sp.start, sp.end)).select(*book.RISK_COLUMNS)


def snapshot_gates(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Six gate rows per spine date for the nightly snapshot."""
    from .common import run_snapshots
    f = feeds(spark, base)
    sp = spine(as_of, restate_days)
    snaps = run_snapshots(f, as_of, restate_days).persist()
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    rollup = position.position_rollup(position.position_by_coupon(snaps, lots))
    return gates.snapshot_gates(spark, snaps, position.daily_position(snaps), rollup, sp)


def nightly_gate_check(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days,
                       store_root: str | None = None, run_id: str | None = None, run_ts=None,
                       raise_on_fail: bool = True) -> DataFrame:
    """Gate the spine, log the gates to the audit table, raise on FAIL; rows carry the verdict."""
    from .common import run_snapshots
    a = as_date(as_of)
    store = _store(spark, store_root, "gate_check")
    f = feeds(spark, base)
    sp = spine(a, restate_days)
    snaps = run_snapshots(f, a, restate_days).persist()
    lots = position.hedge_lots(f.hedge_trades, f.tba_marks, sp)
    rollup = position.position_rollup(position.position_by_coupon(snaps, lots))
    return evaluate_gates(spark, store, snaps, rollup, sp, run_id or uuid.uuid4().hex,
                          run_ts or dt.datetime.now(dt.timezone.utc), a, raise_on_fail)


def gate_verdict_of(store: Store) -> DataFrame:
    """Verdict of the latest run in a store's audit log."""
    return gates.gate_verdict(store.read("cm_job_audit"))


def snapshot_backfill(spark: SparkSession, base: str, start=dt.date(2026, 8, 1), end=AS_OF, grid_dates=None,
                      store_root: str | None = None) -> DataFrame:
    """Rebuild past snapshots with the grid in force each day; only those date partitions change."""
    from .pnl import backfill_snapshots
    store = _store(spark, store_root, "backfill")
    f = feeds(spark, base)
    snaps = backfill_snapshots(f, start, end, grid_dates).select(*SNAPSHOT_COLUMNS, "grid_as_of_date")
    dates = date_range(start, end)
    store.replace_partitions("lock_snapshot_backfill", snaps, "as_of_date", dates)
    out = store.read("lock_snapshot_backfill").where(F.col("as_of_date").between(as_date(start), as_date(end)))
    return out.select("as_of_date", "lock_id", "status", "upb", "pt", "pt_source", "grid_as_of_date", "pt_weighted_upb",
                      "econ_usd")


def macro_refresh(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Merge pulled prints into the observation store (newest pull wins), rebuild the daily series."""
    store = _store(spark, store_root, "macro")
    pulled = feeds(spark, base).macro_observations
    cols = ["series_id", "obs_date", "value", "is_missing", "pulled_ts"]
    merged_in = pulled.select(*cols)
    if store.exists("ref_fred_observation"):
        merged_in = merged_in.unionByName(store.read("ref_fred_observation").select(*cols))
    merged = macro.latest_prints(merged_in)
    store.overwrite("ref_fred_observation", merged.select(*cols), ["series_id"])
    obs = store.read("ref_fred_observation")
    daily = macro.macro_daily(obs)
    series = [r[0] for r in obs.select("series_id").distinct().collect()]
    store.replace_partitions("ref_fred_daily", daily, "series_id", series)
    return store.read("ref_fred_daily").select("series_id", "calendar_date", "value", "is_observed", "is_interpolated",
                                               "prev_obs_date", "next_obs_date")


# Required (key and time) columns per feed, and the code columns with their domains.
REQUIRED = {
    "rate_locks": ["lock_id", "lock_ts"],
    "lock_status_history": ["lock_id", "status_ts"],
    "lock_events": ["event_id", "lock_id", "event_ts"],
    "funded_loans": ["loan_id", "fund_ts"],
    "loan_sales": ["sale_id", "sale_date"],
    "warehouse_draws": ["draw_id", "fund_date"],
    "hedge_trades": ["trade_id", "trade_ts", "side"],
    "tba_marks": ["as_of_date", "coupon_bucket", "tba_price_pts"],
}
DOMAINS = {
    "rate_locks": {"status": STATUS_ORDER, "channel": CHANNELS, "purpose": PURPOSES},
    "lock_status_history": {"status": STATUS_ORDER},
    "lock_events": {"event_type": EVENT_TYPES},
    "hedge_trades": {"side": SIDES},
}
NULLABLE_CODES = {("rate_locks", "channel")}


def conform_feed(df: DataFrame, table: str) -> DataFrame:
    """Normalise a feed's codes and tag each row with its first failed rule (null when accepted)."""
    doms = DOMAINS.get(table, {})
    for c in doms:
        df = df.withColumn(c, side(c) if c == "side" else code(c))
    rule = None
    checks = [(F.col(c).isNull(), f"missing_{c}") for c in REQUIRED[table]]
    for c, values in doms.items():
        bad = ~F.col(c).isin(*values)
        if (table, c) in NULLABLE_CODES:
            bad = F.col(c).isNotNull() & bad
        else:
            bad = F.col(c).isNull() | bad
        checks.append((bad, f"bad_{c}"))
    for cond, name in checks:
        rule = F.when(cond, name) if rule is None else rule.when(cond, name)
    return df.withColumn("failed_rule", rule)


def feed_conformance(spark: SparkSession, base: str, store_root: str | None = None) -> DataFrame:
    """Cast feeds to their schemas, normalise codes, quarantine bad rows and count per table."""
    store = _store(spark, store_root, "conformance")
    f = feeds(spark, base)
    out = None
    for t in REQUIRED:
        raw = getattr(f, t)
        dedup = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        tagged = store.stage(f"conform_{t}", conform_feed(dedup, t), [])
        store.overwrite(f"accepted_{t}", tagged.where(F.col("failed_rule").isNull()).drop("failed_rule", "_copies")
                        .dropDuplicates(), [])
        store.overwrite(f"quarantine_{t}", tagged.where(F.col("failed_rule").isNotNull()).drop("_copies"), [])
        c = tagged.agg(F.sum("_copies").alias("rows_read"), F.count(F.lit(1)).alias("distinct_rows"),
                       F.count(F.when(F.col("failed_rule").isNull(), 1)).alias("accepted_rows"),
                       F.count(F.when(F.col("failed_rule").isNotNull(), 1)).alias("rejected_rows"))
        c = c.select(F.lit(t).alias("table_name"), F.col("rows_read").cast("long"), "distinct_rows", "accepted_rows",
                     "rejected_rows")
        out = c if out is None else out.unionByName(c)
    return out


def read_evolving(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One table over data written before and after nullable columns were added.

    Parquet schema merging lines the files up by name; old rows read the added columns as null.
    """
    return spark.read.option("mergeSchema", "true").parquet(*paths)
