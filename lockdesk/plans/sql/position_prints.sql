-- Pipeline and hedge per 15-minute print of 2026-09-11 (13:30-20:00) on the grid of 2026-09-10.
-- uses: pt_grid[A=2026-09-10] AS g
WITH p AS (
  SELECT x AS print_ts FROM unnest(generate_series(TIMESTAMPTZ '2026-09-11 13:30:00+00', TIMESTAMPTZ '2026-09-11 20:00:00+00', INTERVAL 15 MINUTE)) t(x)
), h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price FROM lock_status_history
), r AS (
  SELECT p.print_ts, h.* FROM p JOIN h ON h.status_ts <= p.print_ts
  QUALIFY row_number() OVER (PARTITION BY p.print_ts, h.lock_id ORDER BY status_ts DESC,
      coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], status), 0) DESC,
      net_price_current DESC NULLS LAST, upb DESC NULLS LAST, status DESC, days_to_expire DESC NULLS LAST,
      borrower_buy_price DESC NULLS LAST, lock_net_price DESC NULLS LAST) = 1
), s AS (
  SELECT p.print_ts, l.lock_id, coalesce(r.status, lower(trim(l.status))) AS status, coalesce(r.upb, l.original_upb) AS upb,
         coalesce(r.net_price_current, coalesce(r.lock_net_price, l.lock_net_price)) AS p_now,
         coalesce(r.lock_net_price, l.lock_net_price) AS p_lock, coalesce(r.borrower_buy_price, l.borrower_buy_price) AS p_buy,
         lower(trim(l.channel)) AS channel, lower(trim(l.purpose)) AS purpose, trim(l.product) AS product, trim(l.coupon_bucket) AS coupon_bucket
  FROM p JOIN rate_locks l ON l.lock_ts <= p.print_ts LEFT JOIN r ON r.lock_id = l.lock_id AND r.print_ts = p.print_ts
), b AS (
  SELECT *, CAST(p_now - p_lock AS DECIMAL(12,6)) AS mv FROM s WHERE status NOT IN ('fallen_out', 'expired', 'sold')
), bb AS (
  SELECT *, CASE WHEN mv <= -0.75 THEN 'itm_deep' WHEN mv <= -0.25 THEN 'itm' WHEN mv <= 0.25 THEN 'atm' WHEN mv <= 0.75 THEN 'otm' ELSE 'otm_deep' END AS itm FROM b
), sc AS (
  SELECT bb.*, CASE WHEN bb.status = 'funded' THEN 1.0 ELSE least(0.99, greatest(0.05, CAST(coalesce(lf.pt_forecast, pa.pt_forecast, 0.75) AS DOUBLE))) END AS pt
  FROM bb
  LEFT JOIN g lf ON lf.rate_itm_bucket IS NOT NULL AND lf.status = bb.status AND lf.channel = bb.channel AND lf.purpose = bb.purpose
       AND lf.product = bb.product AND lf.rate_itm_bucket = bb.itm
  LEFT JOIN g pa ON pa.rate_itm_bucket IS NULL AND pa.status = bb.status AND pa.channel = bb.channel AND pa.purpose = bb.purpose AND pa.product = bb.product
), pipe AS (
  SELECT print_ts, coupon_bucket,
         coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN CAST(upb AS DOUBLE) * pt END), 0) AS ptwlv_usd,
         coalesce(sum(CASE WHEN status = 'funded' THEN CAST(upb AS DOUBLE) END), 0) AS hfs_upb_usd,
         sum(CAST(upb AS DOUBLE) * pt * CAST(p_now - p_buy AS DOUBLE) / 100) AS econ_usd,
         sum(CAST(upb AS DOUBLE) * pt * CAST(mv AS DOUBLE) / 100) AS pipeline_mtm_usd,
         sum(CAST(upb AS DOUBLE) * pt * 5.20 / 10000) AS pipeline_dv01_usd
  FROM sc GROUP BY ALL
), mk AS (
  SELECT p.print_ts, trim(m.coupon_bucket) AS coupon_bucket, m.tba_eff_duration FROM p JOIN tba_marks m
    ON m.print_ts IS NOT NULL AND m.as_of_date = DATE '2026-09-11' AND m.print_ts <= p.print_ts
  QUALIFY row_number() OVER (PARTITION BY p.print_ts, trim(m.coupon_bucket) ORDER BY m.print_ts DESC, m.tba_price_pts DESC, m.tba_eff_duration DESC NULLS LAST) = 1
), hd AS (
  SELECT p.print_ts, trim(t.coupon_bucket) AS coupon_bucket,
         sum(CASE upper(trim(t.side)) WHEN 'SELL' THEN 1 WHEN 'BUY' THEN -1 END * CAST(t.notional AS DOUBLE)) AS hedge_short_usd,
         sum(CASE upper(trim(t.side)) WHEN 'SELL' THEN 1 WHEN 'BUY' THEN -1 END * CAST(t.notional AS DOUBLE)
             * coalesce(CAST(mk.tba_eff_duration AS DOUBLE), 0) / 10000) AS hedge_dv01_usd
  FROM p JOIN hedge_trades t ON t.trade_ts <= p.print_ts AND (t.pairoff_ts IS NULL OR t.pairoff_ts > p.print_ts)
  LEFT JOIN mk ON mk.print_ts = p.print_ts AND mk.coupon_bucket = trim(t.coupon_bucket)
  GROUP BY ALL
)
SELECT coalesce(a.print_ts, h.print_ts) AS print_ts, coalesce(a.coupon_bucket, h.coupon_bucket) AS coupon_bucket,
       coalesce(ptwlv_usd, 0) AS ptwlv_usd, coalesce(hfs_upb_usd, 0) AS hfs_upb_usd, coalesce(econ_usd, 0) AS econ_usd,
       coalesce(pipeline_mtm_usd, 0) AS pipeline_mtm_usd, coalesce(pipeline_dv01_usd, 0) AS pipeline_dv01_usd,
       coalesce(hedge_short_usd, 0) AS hedge_short_usd, coalesce(hedge_dv01_usd, 0) AS hedge_dv01_usd
FROM pipe a FULL OUTER JOIN hd h ON a.print_ts = h.print_ts AND a.coupon_bucket = h.coupon_bucket
