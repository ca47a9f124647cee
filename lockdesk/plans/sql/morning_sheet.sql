-- One-row morning sheet for 2026-09-10.
-- uses: position_by_coupon
WITH s AS (
  SELECT sum(gross_locked_upb) AS locked_upb, sum(ptwlv_usd) AS ptwlv_usd, sum(hfs_upb_usd) AS hfs_upb_usd,
         sum(pipeline_mtm_usd) AS pipeline_mtm_usd, sum(hedge_mtm_usd) AS hedge_mtm_usd, sum(net_mtm_usd) AS net_mtm_usd,
         sum(pipeline_dv01_usd) AS pipeline_dv01_usd, sum(hedge_dv01_usd) AS hedge_dv01_usd, sum(hedge_short_usd) AS sh
  FROM position_by_coupon WHERE as_of_date = DATE '2026-09-10'
)
SELECT DATE '2026-09-10' AS as_of_date, locked_upb, ptwlv_usd, hfs_upb_usd, pipeline_mtm_usd, hedge_mtm_usd, net_mtm_usd,
       pipeline_dv01_usd, hedge_dv01_usd,
       CASE WHEN ptwlv_usd + hfs_upb_usd = 0 THEN NULL ELSE sh / (ptwlv_usd + hfs_upb_usd) END AS pt_coverage,
       CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE hedge_dv01_usd / pipeline_dv01_usd END AS duration_coverage,
       CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE (pipeline_dv01_usd - hedge_dv01_usd) / pipeline_dv01_usd END AS net_dv01_pct
FROM s
