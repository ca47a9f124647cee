-- Type-2 versions of warehouse facility terms.
WITH t AS (SELECT DISTINCT trim(facility) AS facility, effective_from, committed_capacity, advance_rate, spread_bps, lender_name FROM credit_line_terms),
c AS (
  SELECT *, lag(committed_capacity) OVER w AS pc, lag(advance_rate) OVER w AS pa, lag(spread_bps) OVER w AS ps,
         row_number() OVER w AS rn
  FROM t WINDOW w AS (PARTITION BY facility ORDER BY effective_from)
), v AS (
  SELECT * FROM c WHERE rn = 1 OR committed_capacity IS DISTINCT FROM pc OR advance_rate IS DISTINCT FROM pa OR spread_bps IS DISTINCT FROM ps
)
SELECT facility, effective_from, lead(effective_from) OVER w AS effective_to, committed_capacity, advance_rate, spread_bps,
       lead(effective_from) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY facility ORDER BY effective_from)
