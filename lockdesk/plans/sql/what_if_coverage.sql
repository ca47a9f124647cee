-- Coverage per coupon on 2026-09-10 after three candidate trades.
-- uses: position_by_coupon
WITH c AS (
  SELECT * FROM (VALUES ('UMBS_30_6.0', 'SELL', 10000000.0), ('UMBS_30_6.5', 'SELL', 5000000.0), ('G2_30_6.0', 'BUY', 2000000.0))
    t(coupon_bucket, side, notional)
), dur AS (
  SELECT trim(coupon_bucket) AS coupon_bucket, tba_eff_duration FROM tba_marks WHERE print_ts IS NULL AND as_of_date <= DATE '2026-09-10'
  QUALIFY row_number() OVER (PARTITION BY trim(coupon_bucket) ORDER BY as_of_date DESC, tba_price_pts DESC, tba_eff_duration DESC NULLS LAST) = 1
), a AS (
  SELECT c.coupon_bucket, sum(CASE side WHEN 'SELL' THEN 1 ELSE -1 END * notional) AS add_short,
         sum(CASE side WHEN 'SELL' THEN 1 ELSE -1 END * notional * coalesce(CAST(d.tba_eff_duration AS DOUBLE), 0) / 10000) AS add_dv01
  FROM c LEFT JOIN dur d USING (coupon_bucket) GROUP BY c.coupon_bucket
), p AS (SELECT * FROM position_by_coupon WHERE as_of_date = DATE '2026-09-10'),
j AS (
  SELECT coalesce(p.coupon_bucket, a.coupon_bucket) AS coupon_bucket, coalesce(hedge_short_usd, 0) AS sh, coalesce(add_short, 0) AS ash,
         coalesce(hedge_dv01_usd, 0) AS hd, coalesce(add_dv01, 0) AS ad, coalesce(ptwlv_usd, 0) + coalesce(hfs_upb_usd, 0) AS hg,
         coalesce(pipeline_dv01_usd, 0) AS pd
  FROM p FULL OUTER JOIN a ON p.coupon_bucket = a.coupon_bucket
)
SELECT coupon_bucket, sh + ash AS hedge_short_after, hd + ad AS hedge_dv01_after,
       CASE WHEN hg = 0 THEN NULL ELSE sh / hg END AS pt_coverage_before, CASE WHEN hg = 0 THEN NULL ELSE (sh + ash) / hg END AS pt_coverage_after,
       CASE WHEN pd = 0 THEN NULL ELSE (pd - hd - ad) / pd END AS net_dv01_pct_after
FROM j
