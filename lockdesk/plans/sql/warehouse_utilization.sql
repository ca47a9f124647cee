-- Utilization, availability and aging per facility on 2026-09-11.
-- uses: warehouse_balances
WITH t AS (
  SELECT trim(facility) AS facility, lender_name FROM (SELECT DISTINCT * FROM credit_line_terms) WHERE effective_from <= DATE '2026-09-11'
  QUALIFY row_number() OVER (PARTITION BY trim(facility) ORDER BY effective_from DESC, committed_capacity DESC) = 1
)
SELECT b.facility, t.lender_name, b.outstanding_usd, b.committed_capacity, b.available_usd,
       CASE WHEN coalesce(b.committed_capacity, 0) = 0 THEN NULL ELSE CAST(b.outstanding_usd AS DOUBLE) / CAST(b.committed_capacity AS DOUBLE) END AS utilization,
       CASE WHEN b.outstanding_usd = 0 THEN NULL ELSE CAST(b.aged_30_usd AS DOUBLE) / CAST(b.outstanding_usd AS DOUBLE) END AS aged_30_share
FROM warehouse_balances b LEFT JOIN t USING (facility) WHERE b.as_of_date = DATE '2026-09-11'
