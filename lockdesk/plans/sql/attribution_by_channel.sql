-- Daily waterfall per channel.
-- uses: lock_bridge
SELECT as_of_date, channel, sum(econ0) AS econ_sod, sum(econ1) AS econ_eod, sum(d_econ) AS d_econ,
       sum(pnl_new_locks) AS pnl_new_locks, sum(pnl_fallout) AS pnl_fallout, sum(pnl_fund_pt_stepup) AS pnl_fund_pt_stepup,
       sum(pnl_market) AS pnl_market, sum(pnl_pt_revision) AS pnl_pt_revision, sum(pnl_upb_change) AS pnl_upb_change,
       sum(pnl_renego) AS pnl_renego, sum(pnl_residual) AS pnl_residual
FROM lock_bridge GROUP BY as_of_date, channel
