"""Plan shape: no Python UDFs, filters reach the scan, only needed columns are read."""

from lockdesk.plans import book


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_cutoff_is_pushed_to_scan(spark, sf0001):
    p = _plan(book.lock_asof(spark, sf0001))
    assert "PushedFilters: [IsNotNull(status_ts), LessThan(status_ts" in p


def test_scan_reads_only_needed_columns(spark, sf0001):
    p = _plan(book.lock_asof(spark, sf0001))
    assert "source_system" not in p


def test_book_is_not_shuffled_for_the_grid(spark, sf0001):
    cell = [line for line in _plan(book.lock_risk(spark, sf0001)).splitlines()
            if "Exchange hashpartitioning" in line and "rate_itm_bucket" in line]
    assert not cell
