-- Borrowing base against drawn balance per facility and date: every outstanding draw is judged on every date.
-- params: S0=2026-08-01, S1=2026-09-11
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of_date FROM unnest(generate_series(TIMESTAMP '{S0}', TIMESTAMP '{S1}', INTERVAL 1 DAY)) t(x)
), o AS (
  SELECT d.as_of_date, trim(w.facility) AS facility, w.draw_upb, f.funded_upb,
         f.loan_id IS NOT NULL AND date_diff('day', w.fund_date, d.as_of_date) < 30
           AND row_number() OVER (PARTITION BY d.as_of_date, w.loan_id ORDER BY w.fund_date, w.draw_id) = 1 AS accepted
  FROM d JOIN warehouse_draws w ON w.fund_date <= d.as_of_date AND (w.repay_date IS NULL OR w.repay_date > d.as_of_date)
  LEFT JOIN funded_loans f ON f.loan_id = w.loan_id
), g AS (
  SELECT as_of_date, facility, CAST(sum(draw_upb) AS DECIMAL(28,2)) AS outstanding_usd, count(*) FILTER (NOT accepted) AS n_refused,
         CAST(coalesce(sum(funded_upb) FILTER (accepted), 0) AS DOUBLE) AS pledged
  FROM o GROUP BY ALL
), t AS (
  SELECT d.as_of_date, trim(c.facility) AS facility, c.committed_capacity, c.advance_rate
  FROM d JOIN (SELECT DISTINCT * FROM credit_line_terms) c ON c.effective_from <= d.as_of_date
  QUALIFY row_number() OVER (PARTITION BY d.as_of_date, trim(c.facility) ORDER BY c.effective_from DESC, c.committed_capacity DESC,
                             c.advance_rate DESC) = 1
), b AS (
  SELECT g.*, pledged * CAST(advance_rate AS DOUBLE) AS collateral_usd,
         CASE WHEN committed_capacity IS NOT NULL
              THEN least(pledged * CAST(advance_rate AS DOUBLE), CAST(committed_capacity AS DOUBLE)) END AS borrowing_base_usd
  FROM g LEFT JOIN t USING (as_of_date, facility)
)
SELECT as_of_date, facility, outstanding_usd, n_refused, collateral_usd, borrowing_base_usd,
       CASE WHEN borrowing_base_usd IS NOT NULL
            THEN greatest(CAST(outstanding_usd AS DOUBLE) - borrowing_base_usd, 0) END AS shortfall_usd
FROM b
