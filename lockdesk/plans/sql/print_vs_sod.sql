-- Latest print per coupon against the 2026-09-10 position.
-- uses: position_prints, position_by_coupon
WITH n AS (
  SELECT coupon_bucket, print_ts AS latest_print_ts, ptwlv_usd AS ptwlv_now, hfs_upb_usd AS hfs_now, hedge_short_usd AS sh_now FROM position_prints
  QUALIFY row_number() OVER (PARTITION BY coupon_bucket ORDER BY print_ts DESC) = 1
), s AS (
  SELECT coupon_bucket, ptwlv_usd AS ptwlv_sod, hfs_upb_usd AS hfs_sod, hedge_short_usd AS sh_sod FROM position_by_coupon WHERE as_of_date = DATE '2026-09-10'
)
SELECT coalesce(n.coupon_bucket, s.coupon_bucket) AS coupon_bucket, latest_print_ts, ptwlv_sod, ptwlv_now,
       coalesce(ptwlv_now, 0) - coalesce(ptwlv_sod, 0) AS d_ptwlv,
       CASE WHEN ptwlv_sod + hfs_sod = 0 THEN NULL ELSE sh_sod / (ptwlv_sod + hfs_sod) END AS pt_coverage_sod,
       CASE WHEN ptwlv_now + hfs_now = 0 THEN NULL ELSE sh_now / (ptwlv_now + hfs_now) END AS pt_coverage_now
FROM n FULL OUTER JOIN s ON n.coupon_bucket = s.coupon_bucket
