-- Outstanding, 30-day-aged and available balance per facility and date, 2026-08-01..2026-09-11.
-- params: S0=2026-08-01, S1=2026-09-11
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of_date FROM unnest(generate_series(TIMESTAMP '{S0}', TIMESTAMP '{S1}', INTERVAL 1 DAY)) t(x)
), o AS (
  SELECT d.as_of_date, trim(w.facility) AS facility, count(*) AS n_draws, CAST(sum(w.draw_upb) AS DECIMAL(28,2)) AS outstanding_usd,
         CAST(sum(CASE WHEN date_diff('day', w.fund_date, d.as_of_date) >= 30 THEN w.draw_upb ELSE 0 END) AS DECIMAL(28,2)) AS aged_30_usd
  FROM d JOIN warehouse_draws w ON w.fund_date <= d.as_of_date AND (w.repay_date IS NULL OR w.repay_date > d.as_of_date)
  GROUP BY ALL
), t AS (
  SELECT d.as_of_date, trim(c.facility) AS facility, c.committed_capacity
  FROM d JOIN (SELECT DISTINCT * FROM credit_line_terms) c ON c.effective_from <= d.as_of_date
  QUALIFY row_number() OVER (PARTITION BY d.as_of_date, trim(c.facility) ORDER BY c.effective_from DESC, c.committed_capacity DESC) = 1
)
SELECT o.as_of_date, o.facility, o.n_draws, o.outstanding_usd, o.aged_30_usd, t.committed_capacity,
       CAST(t.committed_capacity - o.outstanding_usd AS DECIMAL(28,2)) AS available_usd
FROM o LEFT JOIN t USING (as_of_date, facility)
