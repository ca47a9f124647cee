-- Hedge short per date and coupon that gives coverage 1.
-- uses: lock_snapshots
WITH p AS (
  SELECT as_of_date, coupon_bucket,
    coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN pt_weighted_upb END), 0) AS ptwlv_usd,
    coalesce(sum(CASE WHEN status = 'funded' THEN CAST(upb AS DOUBLE) END), 0) AS hfs_upb_usd
  FROM lock_snapshots GROUP BY ALL
)
SELECT as_of_date, coupon_bucket, ptwlv_usd + hfs_upb_usd AS target_short_usd,
       CASE WHEN ptwlv_usd + hfs_upb_usd = 0 THEN NULL ELSE 1.0 END AS pt_coverage_with_target FROM p
