-- Days on the warehouse line, carry and NIM per draw as of 2026-09-11 (actual/360).
WITH d AS (
  SELECT w.draw_id, w.loan_id, trim(w.facility) AS facility, w.fund_date, w.warehouse_rate, f.funded_upb, f.note_rate,
         date_diff('day', w.fund_date, CASE WHEN w.repay_date IS NULL OR w.repay_date > DATE '2026-09-11' THEN DATE '2026-09-11'
                                            ELSE w.repay_date END) AS days
  FROM warehouse_draws w LEFT JOIN funded_loans f USING (loan_id) WHERE w.fund_date <= DATE '2026-09-11'
)
SELECT draw_id, loan_id, facility, CAST(days AS INTEGER) AS days_on_line, funded_upb AS upb,
       CAST(funded_upb AS DOUBLE) * CAST(warehouse_rate AS DOUBLE) * days / 360 AS carry_usd,
       CAST(funded_upb AS DOUBLE) * (CAST(note_rate AS DOUBLE) / 100 - CAST(warehouse_rate AS DOUBLE)) * days / 360 AS nim_usd,
       CAST(warehouse_rate AS DOUBLE) * days / 360 * 100 AS carry_pts,
       (CAST(note_rate AS DOUBLE) / 100 - CAST(warehouse_rate AS DOUBLE)) * days / 360 * 100 AS nim_pts
FROM d
