-- Book and hedge of 2026-09-11 under parallel yield shocks, pull-through scored anew at each price.
-- uses: _lock_book[S0=2026-09-11] AS b, pt_grid, hedge_lots[S0=2026-09-11] AS lots
WITH d AS (
  SELECT trim(coupon_bucket) AS coupon_bucket, tba_eff_duration AS duration FROM tba_marks
  WHERE print_ts IS NULL AND tba_eff_duration IS NOT NULL AND as_of_date <= DATE '2026-09-11'
  QUALIFY row_number() OVER (PARTITION BY trim(coupon_bucket) ORDER BY as_of_date DESC, tba_eff_duration DESC) = 1
), s AS (SELECT unnest([-50, -25, -10, 0, 10, 25, 50]) AS shock_bps),
x AS (
  SELECT s.shock_bps, b.*, p_now - coalesce(CASE WHEN b.product <> 'JUMBO_30' THEN d.duration END, 5.2) * s.shock_bps / 100 AS p
  FROM b CROSS JOIN s LEFT JOIN d ON d.coupon_bucket = b.coupon_bucket
), y AS (
  SELECT *, CAST(p - lock_net_price AS DECIMAL(12,6)) AS move FROM x
), z AS (
  SELECT *, CASE WHEN move <= -0.75 THEN 'itm_deep' WHEN move <= -0.25 THEN 'itm' WHEN move <= 0.25 THEN 'atm' WHEN move <= 0.75 THEN 'otm' ELSE 'otm_deep' END AS bucket FROM y
), w AS (
  SELECT z.*, CAST(upb AS DOUBLE) * CASE WHEN z.status = 'funded' THEN 1.0
              ELSE least(0.99, greatest(0.05, CAST(coalesce(lf.pt_forecast, pa.pt_forecast, 0.75) AS DOUBLE))) END AS wt
  FROM z LEFT JOIN pt_grid lf ON lf.rate_itm_bucket = z.bucket AND lf.status = z.status AND lf.channel = z.channel AND lf.purpose = z.purpose AND lf.product = z.product
  LEFT JOIN pt_grid pa ON pa.rate_itm_bucket IS NULL AND pa.status = z.status AND pa.channel = z.channel AND pa.purpose = z.purpose AND pa.product = z.product
), g AS (
  SELECT shock_bps, coupon_bucket, coalesce(sum(wt) FILTER (WHERE status <> 'funded'), 0) AS ptwlv_usd,
         coalesce(sum(CAST(upb AS DOUBLE)) FILTER (WHERE status = 'funded'), 0) AS hfs_upb_usd, sum(wt * CAST(p - borrower_buy_price AS DOUBLE) / 100) AS econ
  FROM w GROUP BY ALL
), h AS (
  SELECT shock_bps, coupon_bucket, sum(short_usd) AS short, shock_bps * coalesce(sum(lot_dv01_usd), 0) AS change FROM lots CROSS JOIN s GROUP BY shock_bps, coupon_bucket
), j AS (
  SELECT coalesce(g.shock_bps, h.shock_bps) AS shock_bps, coalesce(g.coupon_bucket, h.coupon_bucket) AS coupon_bucket, coalesce(ptwlv_usd, 0) AS ptwlv_usd,
         coalesce(hfs_upb_usd, 0) AS hfs_upb_usd, coalesce(g.econ - g0.econ, 0) AS pipeline_change_usd, coalesce(change, 0) AS hedge_change_usd, coalesce(short, 0) AS short
  FROM g JOIN (SELECT coupon_bucket, econ FROM g WHERE shock_bps = 0) g0 USING (coupon_bucket)
  FULL JOIN h ON h.shock_bps = g.shock_bps AND h.coupon_bucket = g.coupon_bucket
)
SELECT shock_bps, coupon_bucket, ptwlv_usd, hfs_upb_usd, pipeline_change_usd, hedge_change_usd, pipeline_change_usd + hedge_change_usd AS net_change_usd,
       CASE WHEN ptwlv_usd + hfs_upb_usd <> 0 THEN short / (ptwlv_usd + hfs_upb_usd) END AS pt_coverage
FROM j
