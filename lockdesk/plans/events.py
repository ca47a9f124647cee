"""Jobs over lock events, relock chains, eligibility captures and type-2 versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import eligibility, events, pullthrough, versions
from ..operators import reports
from ..settings import DEFAULTS
from .common import AS_OF, feeds, last_run, run_snapshots


def _enriched(f):
    return events.enrich_lock_events(f.lock_events, f.rate_locks, f.tba_marks)


def enrich_lock_events(spark: SparkSession, base: str) -> DataFrame:
    """Distinct events with TBA price at the event, market move since lock and margin give."""
    return _enriched(feeds(spark, base)).select(*events.ENRICHED_COLUMNS)


def soft_fallout(spark: SparkSession, base: str) -> DataFrame:
    """Concession flags per distinct event."""
    return events.soft_fallout(_enriched(feeds(spark, base)))


def lock_desk_leakage(spark: SparkSession, base: str) -> DataFrame:
    """Extension giveaway and renegotiation cost by event month and channel."""
    return events.lock_desk_leakage(_enriched(feeds(spark, base)))


def event_summary(spark: SparkSession, base: str) -> DataFrame:
    """Event counts by type with a total row."""
    return events.event_summary(_enriched(feeds(spark, base)))


def lock_chains(spark: SparkSession, base: str) -> DataFrame:
    """Root of every lock's relock chain."""
    from ..sources.store import work_dir
    work_dir(spark)
    f = feeds(spark, base)
    return events.lock_chains(spark, f.lock_events, f.rate_locks)


def assign_prints(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct event with its 15-minute print and late flag (batch form of the stream)."""
    f = feeds(spark, base)
    return events.assign_prints(f.lock_events.dropDuplicates(["event_id"])).select(*events.PRINT_COLUMNS)


def l2f_ex_save(spark: SparkSession, base: str, as_of=AS_OF) -> DataFrame:
    """Lock-to-fund per channel as funded and net of concession saves."""
    f = feeds(spark, base)
    res = pullthrough.pt_resolved_locks(f.rate_locks, f.lock_status_history, f.funded_loans, as_of)
    return pullthrough.l2f_ex_save(res, _enriched(f), as_of)


def lock_eligibility(spark: SparkSession, base: str) -> DataFrame:
    """Lock-time credit and collateral rows with labels."""
    return eligibility.lock_eligibility(feeds(spark, base).loan_eligibility)


def snapshot_with_note(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """Snapshot rows labelled with note structure, property type and occupancy at lock."""
    f = feeds(spark, base)
    s = eligibility.snapshot_with_note(run_snapshots(f, as_of, restate_days), eligibility.lock_eligibility(f.loan_eligibility))
    return s.select("as_of_date", "lock_id", "status", "upb", "pt", "econ_usd", "note_structure", "note_family",
                    "property_type", "occupancy")


def open_book_by_note_itm(spark: SparkSession, base: str, day=AS_OF) -> DataFrame:
    """The day's book by channel, note structure and ITM bucket."""
    f = feeds(spark, base)
    s = eligibility.snapshot_with_note(run_snapshots(f, last_run(day)), eligibility.lock_eligibility(f.loan_eligibility))
    return reports.open_book_by_note_itm(s, day)


def llpa_replay(spark: SparkSession, base: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Recent locks' FICO and LTV at lock against the latest capture."""
    return eligibility.llpa_replay(feeds(spark, base).loan_eligibility, as_of, days)


def loan_attribute_versions(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 versions of loan FICO and LTV."""
    return versions.loan_attribute_versions(feeds(spark, base).loan_eligibility)


def credit_line_versions(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 versions of warehouse facility terms."""
    return versions.credit_line_versions(feeds(spark, base).credit_line_terms)


def late_arrival_triangle(spark: SparkSession, base: str, as_of=AS_OF, restate_days: int = DEFAULTS.restate_days) -> DataFrame:
    """How completely each day's lock events had arrived after each day of the restatement window."""
    return events.late_arrival_triangle(feeds(spark, base).lock_events, as_of, restate_days)
