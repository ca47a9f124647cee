-- Realized lock-to-fund by lock month, channel, product and purpose.
-- uses: pt_resolved_locks
WITH r AS (
  SELECT r.*, l.lock_ts, l.lock_net_price, l.borrower_buy_price, f.fund_ts
  FROM pt_resolved_locks r JOIN rate_locks l USING (lock_id)
  LEFT JOIN (SELECT lock_id, min(fund_ts) AS fund_ts FROM funded_loans WHERE fund_ts < TIMESTAMPTZ '2026-09-12 00:00:00+00' GROUP BY lock_id) f USING (lock_id)
), g AS (
  SELECT CAST(date_trunc('month', CAST(lock_ts AS DATE)) AS DATE) AS lock_month, channel, product, purpose, count(*) AS n_locks,
         count(*) FILTER (WHERE funded_ind = 1) AS n_funded, CAST(sum(original_upb) AS DECIMAL(28,2)) AS locked_upb,
         CAST(coalesce(sum(original_upb) FILTER (WHERE funded_ind = 1), 0) AS DECIMAL(28,2)) AS funded_upb,
         sum(CAST(original_upb AS DOUBLE) * CAST(lock_net_price - borrower_buy_price AS DOUBLE)) AS m,
         avg(CASE WHEN funded_ind = 1 THEN date_diff('day', CAST(lock_ts AS DATE), CAST(fund_ts AS DATE)) END) AS avg_days_to_fund
  FROM r GROUP BY ALL
)
SELECT lock_month, channel, product, purpose, n_locks, n_funded, locked_upb, funded_upb, CAST(n_funded AS DOUBLE) / n_locks AS pt_count,
       CASE WHEN locked_upb = 0 THEN NULL ELSE CAST(funded_upb AS DOUBLE) / CAST(locked_upb AS DOUBLE) END AS pt_vol,
       1 - CAST(n_funded AS DOUBLE) / n_locks AS fallout_rate,
       CASE WHEN locked_upb = 0 THEN NULL ELSE 100 * m / CAST(locked_upb AS DOUBLE) END AS locked_margin_bps, avg_days_to_fund
FROM g
