-- Daily position summed over coupons with recomputed ratios.
-- uses: position_by_coupon
WITH s AS (
  SELECT as_of_date, sum(gross_locked_upb) AS gross_locked_upb, sum(ptwlv_usd) AS ptwlv_usd, sum(hfs_upb_usd) AS hfs_upb_usd,
         sum(pipeline_mtm_usd) AS pipeline_mtm_usd, sum(econ_usd) AS econ_usd, sum(pipeline_dv01_usd) AS pipeline_dv01_usd,
         sum(hedge_short_usd) AS hedge_short_usd, sum(hedge_mtm_usd) AS hedge_mtm_usd, sum(hedge_dv01_usd) AS hedge_dv01_usd,
         sum(net_mtm_usd) AS net_mtm_usd
  FROM position_by_coupon GROUP BY as_of_date
)
SELECT *, CASE WHEN gross_locked_upb + hfs_upb_usd = 0 THEN NULL ELSE hedge_short_usd / (gross_locked_upb + hfs_upb_usd) END AS gross_coverage,
       CASE WHEN ptwlv_usd + hfs_upb_usd = 0 THEN NULL ELSE hedge_short_usd / (ptwlv_usd + hfs_upb_usd) END AS pt_coverage,
       CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE hedge_dv01_usd / pipeline_dv01_usd END AS duration_coverage,
       CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE (pipeline_dv01_usd - hedge_dv01_usd) / pipeline_dv01_usd END AS net_dv01_pct
FROM s
