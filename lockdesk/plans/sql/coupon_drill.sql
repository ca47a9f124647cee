-- Coverage per coupon for 2026-09-10, worst absolute net DV01 share first.
-- uses: position_by_coupon
WITH p AS (
  SELECT coupon_bucket, ptwlv_usd, hfs_upb_usd, hedge_short_usd,
         CASE WHEN ptwlv_usd + hfs_upb_usd = 0 THEN NULL ELSE hedge_short_usd / (ptwlv_usd + hfs_upb_usd) END AS pt_coverage,
         CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE hedge_dv01_usd / pipeline_dv01_usd END AS duration_coverage,
         CASE WHEN pipeline_dv01_usd = 0 THEN NULL ELSE (pipeline_dv01_usd - hedge_dv01_usd) / pipeline_dv01_usd END AS net_dv01_pct
  FROM position_by_coupon WHERE as_of_date = DATE '2026-09-10'
)
SELECT *, CAST(row_number() OVER (ORDER BY abs(net_dv01_pct) DESC NULLS LAST, coupon_bucket) AS INTEGER) AS rank FROM p
