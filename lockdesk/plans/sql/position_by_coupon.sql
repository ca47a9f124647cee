-- Pipeline beside hedge per date and coupon.
-- uses: lock_snapshots, hedge_lots
WITH p AS (
  SELECT as_of_date, coupon_bucket,
    coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN CAST(upb AS DOUBLE) END), 0) AS gross_locked_upb,
    coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN pt_weighted_upb END), 0) AS ptwlv_usd,
    coalesce(sum(CASE WHEN status = 'funded' THEN CAST(upb AS DOUBLE) END), 0) AS hfs_upb_usd,
    coalesce(sum(pipeline_mtm_usd), 0) AS pipeline_mtm_usd, coalesce(sum(econ_usd), 0) AS econ_usd,
    coalesce(sum(pipeline_dv01_usd), 0) AS pipeline_dv01_usd,
    sum(expected_lock_margin_usd) AS m, sum(pt_weighted_upb) AS w
  FROM lock_snapshots GROUP BY ALL
), h AS (
  SELECT as_of_date, coupon_bucket, sum(coalesce(short_usd, 0)) AS hedge_short_usd, sum(coalesce(lot_mtm_usd, 0)) AS hedge_mtm_usd,
         sum(coalesce(lot_dv01_usd, 0)) AS hedge_dv01_usd
  FROM hedge_lots GROUP BY ALL
)
SELECT coalesce(p.as_of_date, h.as_of_date) AS as_of_date, coalesce(p.coupon_bucket, h.coupon_bucket) AS coupon_bucket,
       coalesce(gross_locked_upb, 0) AS gross_locked_upb, coalesce(ptwlv_usd, 0) AS ptwlv_usd, coalesce(hfs_upb_usd, 0) AS hfs_upb_usd,
       coalesce(pipeline_mtm_usd, 0) AS pipeline_mtm_usd, coalesce(econ_usd, 0) AS econ_usd,
       coalesce(pipeline_dv01_usd, 0) AS pipeline_dv01_usd,
       CASE WHEN coalesce(w, 0) = 0 THEN NULL ELSE 10000 * m / w END AS locked_margin_bps,
       coalesce(hedge_short_usd, 0) AS hedge_short_usd, coalesce(hedge_mtm_usd, 0) AS hedge_mtm_usd,
       coalesce(hedge_dv01_usd, 0) AS hedge_dv01_usd, coalesce(pipeline_mtm_usd, 0) + coalesce(hedge_mtm_usd, 0) AS net_mtm_usd
FROM p FULL OUTER JOIN h ON p.as_of_date = h.as_of_date AND p.coupon_bucket = h.coupon_bucket
