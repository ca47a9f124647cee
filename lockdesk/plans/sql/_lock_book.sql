-- Scored lock book on each day 2026-09-06..2026-09-11 (grid of 2026-09-11) with prices and loan id.
-- params: S0=2026-09-06, S1=2026-09-11
-- uses: pt_grid
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of_date FROM unnest(generate_series(TIMESTAMP '{S0}', TIMESTAMP '{S1}', INTERVAL 1 DAY)) t(x)
), h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price FROM lock_status_history
), r AS (
  SELECT d.as_of_date, h.*, row_number() OVER (
           PARTITION BY d.as_of_date, h.lock_id
           ORDER BY status_ts DESC,
                    coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], status), 0) DESC,
                    net_price_current DESC NULLS LAST, upb DESC NULLS LAST, status DESC, days_to_expire DESC NULLS LAST,
                    borrower_buy_price DESC NULLS LAST, lock_net_price DESC NULLS LAST) AS rn
  FROM d JOIN h ON h.status_ts < CAST(d.as_of_date + 1 AS TIMESTAMPTZ)
), s AS (
  SELECT d.as_of_date, l.lock_id, l.loan_id, coalesce(r.status, lower(trim(l.status))) AS status,
         coalesce(r.upb, l.original_upb) AS upb, r.net_price_current,
         coalesce(r.lock_net_price, l.lock_net_price) AS lock_net_price,
         coalesce(r.borrower_buy_price, l.borrower_buy_price) AS borrower_buy_price,
         lower(trim(l.channel)) AS channel, lower(trim(l.purpose)) AS purpose, trim(l.product) AS product,
         trim(l.coupon_bucket) AS coupon_bucket
  FROM d JOIN rate_locks l ON l.lock_ts < CAST(d.as_of_date + 1 AS TIMESTAMPTZ)
  LEFT JOIN r ON r.lock_id = l.lock_id AND r.as_of_date = d.as_of_date AND r.rn = 1
), b AS (
  SELECT *, coalesce(net_price_current, lock_net_price) AS p_now,
         CAST(coalesce(net_price_current, lock_net_price) - lock_net_price AS DECIMAL(12,6)) AS price_move_pts
  FROM s WHERE status NOT IN ('fallen_out', 'expired', 'sold')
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
  SELECT d.as_of_date, m.coupon_bucket, m.tba_price_pts FROM d JOIN (
    SELECT trim(coupon_bucket) AS coupon_bucket, as_of_date AS mark_date, tba_price_pts FROM tba_marks WHERE print_ts IS NULL) m
    ON m.mark_date <= d.as_of_date
  QUALIFY row_number() OVER (PARTITION BY d.as_of_date, m.coupon_bucket ORDER BY m.mark_date DESC, m.tba_price_pts DESC) = 1
)
SELECT p.as_of_date, lock_id, status, channel, purpose, product, p.coupon_bucket, itm_bucket, upb, pt, pt_source, pt_n,
       price_move_pts, CAST(upb AS DOUBLE) * pt AS pt_weighted_upb,
       CAST(upb AS DOUBLE) * pt * CAST(lock_net_price - borrower_buy_price AS DOUBLE) / 100 AS expected_lock_margin_usd,
       CAST(upb AS DOUBLE) * pt * CAST(price_move_pts AS DOUBLE) / 100 AS pipeline_mtm_usd,
       CAST(upb AS DOUBLE) * pt * 5.20 / 10000 AS pipeline_dv01_usd,
       CAST(upb AS DOUBLE) * pt * CAST(p_now - borrower_buy_price AS DOUBLE) / 100 AS econ_usd,
       mk.tba_price_pts, loan_id, p_now, lock_net_price, borrower_buy_price
FROM p LEFT JOIN mk ON mk.coupon_bucket = p.coupon_bucket AND mk.as_of_date = p.as_of_date
