-- Open and funded-unsold locks on 2026-09-11 scored with that day's grid, with the eight measures.
-- uses: lock_asof, pt_grid
WITH b AS (
  SELECT *, coalesce(net_price_current, lock_net_price) AS p_now,
         CAST(coalesce(net_price_current, lock_net_price) - lock_net_price AS DECIMAL(12,6)) AS price_move_pts
  FROM lock_asof WHERE NOT is_terminal
), bb AS (
  SELECT *, CASE WHEN price_move_pts <= -0.75 THEN 'itm_deep' WHEN price_move_pts <= -0.25 THEN 'itm'
                 WHEN price_move_pts <= 0.25 THEN 'atm' WHEN price_move_pts <= 0.75 THEN 'otm' ELSE 'otm_deep' END AS itm_bucket
  FROM b
), sc AS (
  SELECT bb.*, lf.pt_forecast AS leaf_pt, lf.n_locks AS leaf_n, pa.pt_forecast AS par_pt, pa.n_locks AS par_n
  FROM bb
  LEFT JOIN pt_grid lf ON lf.rate_itm_bucket IS NOT NULL AND lf.status = bb.status AND lf.channel = bb.channel
       AND lf.purpose = bb.purpose AND lf.product = bb.product AND lf.rate_itm_bucket = bb.itm_bucket
  LEFT JOIN pt_grid pa ON pa.rate_itm_bucket IS NULL AND pa.status = bb.status AND pa.channel = bb.channel
       AND pa.purpose = bb.purpose AND pa.product = bb.product
), p AS (
  SELECT *,
    CASE WHEN status = 'funded' THEN 1.0
         ELSE least(0.99, greatest(0.05, CAST(coalesce(leaf_pt, par_pt, 0.75) AS DOUBLE))) END AS pt,
    CASE WHEN status = 'funded' THEN 'funded' WHEN leaf_pt IS NOT NULL THEN 'leaf'
         WHEN par_pt IS NOT NULL THEN 'parent' ELSE 'default' END AS pt_source,
    CAST(CASE WHEN status = 'funded' THEN 0 WHEN leaf_pt IS NOT NULL THEN leaf_n WHEN par_pt IS NOT NULL THEN par_n ELSE 0 END AS BIGINT) AS pt_n
  FROM sc
), mk AS (
  SELECT coupon_bucket, tba_price_pts FROM (
    SELECT trim(coupon_bucket) AS coupon_bucket, tba_price_pts,
           row_number() OVER (PARTITION BY trim(coupon_bucket) ORDER BY as_of_date DESC, tba_price_pts DESC) AS rn
    FROM tba_marks WHERE print_ts IS NULL AND as_of_date <= DATE '2026-09-11') WHERE rn = 1
)
SELECT p.as_of_date, lock_id, status, channel, purpose, product, p.coupon_bucket, itm_bucket, upb, pt, pt_source, pt_n,
       price_move_pts, CAST(upb AS DOUBLE) * pt AS pt_weighted_upb,
       CAST(upb AS DOUBLE) * pt * CAST(lock_net_price - borrower_buy_price AS DOUBLE) / 100 AS expected_lock_margin_usd,
       CAST(upb AS DOUBLE) * pt * CAST(price_move_pts AS DOUBLE) / 100 AS pipeline_mtm_usd,
       CAST(upb AS DOUBLE) * pt * 5.20 / 10000 AS pipeline_dv01_usd,
       CAST(upb AS DOUBLE) * pt * CAST(p_now - borrower_buy_price AS DOUBLE) / 100 AS econ_usd,
       mk.tba_price_pts
FROM p LEFT JOIN mk ON mk.coupon_bucket = p.coupon_bucket
