-- Daily waterfall with hedge P&L, net desk P&L and the hedge offset ratio.
-- uses: lock_bridge, hedge_pnl_daily
WITH s AS (
  SELECT as_of_date, sum(econ0) AS econ_sod, sum(econ1) AS econ_eod, sum(d_econ) AS d_econ, sum(pnl_new_locks) AS pnl_new_locks,
         sum(pnl_fallout) AS pnl_fallout, sum(pnl_fund_pt_stepup) AS pnl_fund_pt_stepup, sum(pnl_market) AS pnl_market,
         sum(pnl_pt_revision) AS pnl_pt_revision, sum(pnl_upb_change) AS pnl_upb_change, sum(pnl_renego) AS pnl_renego,
         sum(pnl_residual) AS pnl_residual, sum(residual_funded_out) AS residual_funded_out
  FROM lock_bridge GROUP BY as_of_date
)
SELECT s.*, h.hedge_pnl_usd, s.d_econ + h.hedge_pnl_usd AS net_desk_pnl_usd,
       CASE WHEN s.pnl_market + s.pnl_pt_revision = 0 THEN NULL ELSE -h.hedge_pnl_usd / (s.pnl_market + s.pnl_pt_revision) END AS hedge_offset_ratio
FROM s LEFT JOIN hedge_pnl_daily h USING (as_of_date)
