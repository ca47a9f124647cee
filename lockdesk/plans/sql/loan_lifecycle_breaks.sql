-- Records of the feeds that don't fit together, one test after the other.
-- uses: lock_asof
SELECT 'lock_without_funding' AS break_type, lock_id AS record_id, loan_id, original_upb AS upb FROM rate_locks l
WHERE lower(trim(status)) IN ('funded', 'sold') AND NOT EXISTS (SELECT 1 FROM funded_loans f WHERE f.lock_id = l.lock_id)
UNION ALL
SELECT 'open_after_end', lock_id, loan_id, original_upb FROM rate_locks l
WHERE lock_id IN (SELECT lock_id FROM lock_asof WHERE status IN ('locked', 'approved', 'ctc', 'scheduled'))
  AND EXISTS (SELECT 1 FROM lock_status_history h WHERE h.lock_id = l.lock_id AND h.status_ts < TIMESTAMPTZ '2026-09-12 00:00:00+00'
              AND lower(trim(h.status)) IN ('fallen_out', 'expired', 'sold'))
UNION ALL
SELECT 'funding_without_lock', loan_id, loan_id, funded_upb FROM funded_loans f WHERE NOT EXISTS (SELECT 1 FROM rate_locks l WHERE l.lock_id = f.lock_id)
UNION ALL
SELECT 'funding_without_draw', loan_id, loan_id, funded_upb FROM funded_loans f WHERE NOT EXISTS (SELECT 1 FROM warehouse_draws w WHERE w.loan_id = f.loan_id)
UNION ALL
SELECT 'draw_without_funding', CAST(draw_id AS VARCHAR), loan_id, draw_upb FROM warehouse_draws w WHERE NOT EXISTS (SELECT 1 FROM funded_loans f WHERE f.loan_id = w.loan_id)
UNION ALL
SELECT 'sale_without_funding', CAST(sale_id AS VARCHAR), loan_id, sold_upb FROM loan_sales s WHERE NOT EXISTS (SELECT 1 FROM funded_loans f WHERE f.loan_id = s.loan_id)
UNION ALL
SELECT 'sale_before_funding', CAST(sale_id AS VARCHAR), s.loan_id, sold_upb FROM loan_sales s JOIN funded_loans f ON f.loan_id = s.loan_id WHERE s.sale_date < CAST(f.fund_ts AS DATE)
UNION ALL
SELECT 'sale_not_repaid', CAST(sale_id AS VARCHAR), loan_id, sold_upb FROM loan_sales s WHERE EXISTS (SELECT 1 FROM warehouse_draws w WHERE w.loan_id = s.loan_id AND w.repay_date IS NULL)
UNION ALL
SELECT 'repeated_sale', CAST(sale_id AS VARCHAR), loan_id, sold_upb FROM loan_sales WHERE loan_id IN (SELECT loan_id FROM loan_sales GROUP BY loan_id HAVING count(*) > 1)
