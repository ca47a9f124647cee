-- Coverage per date and coupon family as ratios of sums.
-- uses: position_by_coupon
WITH s AS (
  SELECT as_of_date, regexp_replace(coupon_bucket, '_[^_]*$', '') AS coupon_family, sum(hedge_short_usd) AS hedge_short_usd,
         sum(ptwlv_usd) AS ptwlv_usd, sum(hfs_upb_usd) AS hfs_upb_usd, sum(gross_locked_upb) AS g,
         sum(pipeline_dv01_usd) AS pipeline_dv01_usd, sum(hedge_dv01_usd) AS hedge_dv01_usd
  FROM position_by_coupon GROUP BY ALL
)
SELECT as_of_date, coupon_family, hedge_short_usd, ptwlv_usd, hfs_upb_usd, pipeline_dv01_usd, hedge_dv01_usd,
       CASE WHEN g + hfs_upb_usd = 0 THEN NULL ELSE hedge_short_usd / (g + hfs_upb_usd) END AS gross_coverage,
       CASE WHEN ptwlv_usd + hfs_upb_usd = 0 THEN NULL ELSE hedge_short_usd / (ptwlv_usd + hfs_upb_usd) END AS pt_coverage,
       CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE hedge_dv01_usd / pipeline_dv01_usd END AS duration_coverage,
       CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE (pipeline_dv01_usd - hedge_dv01_usd) / pipeline_dv01_usd END AS net_dv01_pct
FROM s
