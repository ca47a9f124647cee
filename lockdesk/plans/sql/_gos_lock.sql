-- Loan GOS rows with the lock header and the prices in force on the sale date.
-- uses: loan_gos
WITH h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price FROM lock_status_history
), st AS (
  SELECT g.sale_id, h.lock_net_price, h.borrower_buy_price FROM loan_gos g JOIN h ON h.lock_id = g.lock_id
    AND h.status_ts < CAST(g.sale_date + 1 AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY g.sale_id ORDER BY h.status_ts DESC,
      coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], h.status), 0) DESC,
      h.net_price_current DESC NULLS LAST, h.upb DESC NULLS LAST, h.status DESC, h.days_to_expire DESC NULLS LAST,
      h.borrower_buy_price DESC NULLS LAST, h.lock_net_price DESC NULLS LAST) = 1
)
SELECT g.*, lower(trim(l.channel)) AS channel, trim(l.product) AS product, lower(trim(l.purpose)) AS purpose, l.lock_ts,
       CAST(coalesce(st.lock_net_price, l.lock_net_price) AS DOUBLE) AS p_lock,
       CAST(coalesce(st.borrower_buy_price, l.borrower_buy_price) AS DOUBLE) AS p_buy,
       CAST(s.srp_pts AS DOUBLE) AS srp,
       CAST(l.planned_lo_comp_pts AS DOUBLE) AS plc, CAST(l.planned_orig_cost_pts AS DOUBLE) AS poc,
       CAST(coalesce(s.lo_comp_pts, l.planned_lo_comp_pts) AS DOUBLE) AS lo, CAST(coalesce(s.orig_cost_pts, l.planned_orig_cost_pts) AS DOUBLE) AS oc
FROM loan_gos g JOIN loan_sales s USING (sale_id) LEFT JOIN rate_locks l ON l.lock_id = g.lock_id LEFT JOIN st ON st.sale_id = g.sale_id
