-- Current state of every open or funded lock over all status rows, scored on the grid of 2026-09-10.
-- uses: pt_grid[A=2026-09-10] AS g
WITH h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price FROM lock_status_history
), r AS (
  SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY lock_id ORDER BY status_ts DESC,
      coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], status), 0) DESC,
      net_price_current DESC NULLS LAST, upb DESC NULLS LAST, status DESC, days_to_expire DESC NULLS LAST,
      borrower_buy_price DESC NULLS LAST, lock_net_price DESC NULLS LAST) = 1
), s AS (
  SELECT l.lock_id, coalesce(r.status, lower(trim(l.status))) AS status, r.status_ts, coalesce(r.upb, l.original_upb) AS upb,
         coalesce(r.net_price_current, coalesce(r.lock_net_price, l.lock_net_price)) AS p_now,
         coalesce(r.lock_net_price, l.lock_net_price) AS p_lock, coalesce(r.borrower_buy_price, l.borrower_buy_price) AS p_buy,
         lower(trim(l.channel)) AS channel, lower(trim(l.purpose)) AS purpose, trim(l.product) AS product
  FROM rate_locks l LEFT JOIN r USING (lock_id)
), b AS (
  SELECT *, CAST(p_now - p_lock AS DECIMAL(12,6)) AS mv FROM s WHERE status NOT IN ('fallen_out', 'expired', 'sold')
), bb AS (
  SELECT *, CASE WHEN mv <= -0.75 THEN 'itm_deep' WHEN mv <= -0.25 THEN 'itm' WHEN mv <= 0.25 THEN 'atm' WHEN mv <= 0.75 THEN 'otm' ELSE 'otm_deep' END AS itm FROM b
), sc AS (
  SELECT bb.*, CASE WHEN bb.status = 'funded' THEN 1.0 ELSE least(0.99, greatest(0.05, CAST(coalesce(lf.pt_forecast, pa.pt_forecast, 0.75) AS DOUBLE))) END AS pt,
         CASE WHEN bb.status = 'funded' THEN 'funded' WHEN lf.pt_forecast IS NOT NULL THEN 'leaf' WHEN pa.pt_forecast IS NOT NULL THEN 'parent' ELSE 'default' END AS pt_source
  FROM bb
  LEFT JOIN g lf ON lf.rate_itm_bucket IS NOT NULL AND lf.status = bb.status AND lf.channel = bb.channel AND lf.purpose = bb.purpose
       AND lf.product = bb.product AND lf.rate_itm_bucket = bb.itm
  LEFT JOIN g pa ON pa.rate_itm_bucket IS NULL AND pa.status = bb.status AND pa.channel = bb.channel AND pa.purpose = bb.purpose AND pa.product = bb.product
)
SELECT lock_id, status, status_ts, upb, pt, pt_source, CAST(upb AS DOUBLE) * pt AS pt_weighted_upb,
       CAST(upb AS DOUBLE) * pt * CAST(p_now - p_buy AS DOUBLE) / 100 AS econ_usd
FROM sc
