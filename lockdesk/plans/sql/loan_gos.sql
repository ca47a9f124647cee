-- Realized gain on sale and slippage per sale.
WITH s AS (
  SELECT ls.*, f.lock_id, f.funded_upb, f.note_rate AS note FROM loan_sales ls LEFT JOIN funded_loans f USING (loan_id)
), h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price FROM lock_status_history
), st AS (
  SELECT s.sale_id, h.lock_net_price, h.borrower_buy_price FROM s JOIN h ON h.lock_id = s.lock_id
    AND h.status_ts < CAST(s.sale_date + 1 AS TIMESTAMPTZ)
  QUALIFY row_number() OVER (PARTITION BY s.sale_id ORDER BY h.status_ts DESC,
      coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], h.status), 0) DESC,
      h.net_price_current DESC NULLS LAST, h.upb DESC NULLS LAST, h.status DESC, h.days_to_expire DESC NULLS LAST,
      h.borrower_buy_price DESC NULLS LAST, h.lock_net_price DESC NULLS LAST) = 1
), c AS (
  SELECT s.sale_id,
         sum(CAST(s.funded_upb AS DOUBLE) * CAST(w.warehouse_rate AS DOUBLE)
             * date_diff('day', w.fund_date, CASE WHEN w.repay_date IS NULL OR w.repay_date > s.sale_date THEN s.sale_date ELSE w.repay_date END) / 360) AS carry_usd,
         sum(CAST(s.funded_upb AS DOUBLE) * (CAST(s.note AS DOUBLE) / 100 - CAST(w.warehouse_rate AS DOUBLE))
             * date_diff('day', w.fund_date, CASE WHEN w.repay_date IS NULL OR w.repay_date > s.sale_date THEN s.sale_date ELSE w.repay_date END) / 360) AS nim_usd
  FROM s JOIN warehouse_draws w ON w.loan_id = s.loan_id AND w.fund_date <= s.sale_date GROUP BY s.sale_id
), j AS (
  SELECT s.*, CAST(coalesce(st.lock_net_price, l.lock_net_price) AS DOUBLE) AS p_lock,
         CAST(coalesce(st.borrower_buy_price, l.borrower_buy_price) AS DOUBLE) AS p_buy,
         CAST(l.planned_lo_comp_pts AS DOUBLE) AS plc, CAST(l.planned_orig_cost_pts AS DOUBLE) AS poc,
         CAST(s.sold_upb AS DOUBLE) AS u, coalesce(c.carry_usd / CAST(s.sold_upb AS DOUBLE) * 100, 0) AS carry_pts,
         coalesce(c.nim_usd / CAST(s.sold_upb AS DOUBLE) * 100, 0) AS nim_pts
  FROM s LEFT JOIN rate_locks l ON l.lock_id = s.lock_id LEFT JOIN st ON st.sale_id = s.sale_id LEFT JOIN c ON c.sale_id = s.sale_id
), g AS (
  SELECT *, CAST(sale_price_pts AS DOUBLE) + CAST(srp_pts AS DOUBLE) - CAST(llpa_pts AS DOUBLE) - CAST(gfee_pts AS DOUBLE)
            - CAST(file_fee_usd AS DOUBLE) / u * 100 AS net_sale_pts,
         coalesce(CAST(pairoff_pnl_usd AS DOUBLE), 0) / u * 100 AS pairoff_pts,
         CAST(coalesce(lo_comp_pts, plc) AS DOUBLE) AS lo, CAST(coalesce(orig_cost_pts, poc) AS DOUBLE) AS oc
  FROM j
)
SELECT sale_id, loan_id, lock_id, sale_date, sold_upb, funded_upb, net_sale_pts, carry_pts, nim_pts, pairoff_pts,
       net_sale_pts - carry_pts + nim_pts + pairoff_pts - p_buy - lo - oc AS gos_pts,
       (net_sale_pts - carry_pts + nim_pts + pairoff_pts - p_buy - lo - oc) * u / 100 AS gos_usd,
       (net_sale_pts - carry_pts + nim_pts + pairoff_pts - p_buy - lo - oc) * 100 AS gos_bps,
       (net_sale_pts - carry_pts + nim_pts + pairoff_pts - p_buy - lo - oc) - (p_lock - p_buy - plc - poc) AS slippage_pts
FROM g
