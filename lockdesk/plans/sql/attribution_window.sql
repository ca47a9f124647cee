-- Daily waterfall over the ten days to 2026-09-11 with the residual share.
-- uses: attribution_daily AS ad
SELECT as_of_date, d_econ, pnl_market, pnl_pt_revision, pnl_residual, hedge_pnl_usd, net_desk_pnl_usd,
       CASE WHEN d_econ = 0 THEN NULL ELSE abs(pnl_residual) / abs(d_econ) END AS residual_share
FROM ad WHERE as_of_date > DATE '2026-09-01' AND as_of_date <= DATE '2026-09-11'
