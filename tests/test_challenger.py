"""The learned chance to fund beats a constant and knows nothing of the future."""

import datetime as dt

from pyspark.sql import functions as F

from lockdesk.operators import challenger
from lockdesk.plans import pnl

DAY = dt.date(2026, 6, 15)


def test_beats_the_best_constant(spark, sf001):
    rows = pnl.pt_challenger(spark, sf001).collect()
    assert len({(r.forecast_date, r.lock_id) for r in rows}) == len(rows)
    assert all(0.05 <= r.pt_model <= 0.99 for r in rows)
    known = [r for r in rows if r.funded_ind is not None]
    share = sum(r.funded_ind for r in known) / len(known)
    error = sum((r.pt_model - r.funded_ind) ** 2 for r in known) / len(known)
    assert len(known) >= 1000 and error <= 0.8 * share * (1 - share), (len(known), error, share * (1 - share))


def test_nothing_later_than_the_forecast_counts(spark, sf001):
    locks, history, funded = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("rate_locks", "lock_status_history", "funded_loans"))
    end = F.lit(DAY + dt.timedelta(days=1)).cast("timestamp")
    whole = challenger.track_record(locks, history, funded, [DAY])
    known = challenger.track_record(locks.where(F.col("lock_ts") < end), history.where(F.col("status_ts") < end),
                                    funded.where(F.col("fund_ts") < end), [DAY])
    assert whole.count() > 10
    assert sorted(whole.collect()) == sorted(known.collect())


def test_a_new_description_leans_on_broader_ones(spark):
    schema = "forecast_date date, status string, waited int, itm_bucket string, expires int"
    record = spark.createDataFrame([(DAY, "ctc", 0, "atm", 1, 1000, 900), (DAY, "locked", 0, "atm", 1, 1000, 100)], schema + ", n long, n_funded long")
    books = spark.createDataFrame([(DAY, "ctc", 0, "atm", 1), (DAY, "ctc", 12, "otm", 0), (DAY, "new code", 0, "", 99)], schema)
    got = {(r.status, r.waited): r.pt_model for r in challenger.chances(record, books).collect()}
    assert abs(got["ctc", 0] - 0.9) < 0.01 and abs(got["ctc", 12] - 0.9) < 0.02 and abs(got["new code", 0] - 0.5) < 0.01
