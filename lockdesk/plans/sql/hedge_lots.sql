-- Open TBA lots on each day 2026-09-06..2026-09-11 with mark, MTM and DV01.
-- params: S0=2026-09-06, S1=2026-09-11
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of_date FROM unnest(generate_series(TIMESTAMP '{S0}', TIMESTAMP '{S1}', INTERVAL 1 DAY)) t(x)
), t AS (
  SELECT trade_id, trade_ts, trim(coupon_bucket) AS coupon_bucket, upper(trim(side)) AS side, notional, price_pts, pairoff_ts,
         CASE upper(trim(side)) WHEN 'SELL' THEN 1 WHEN 'BUY' THEN -1 END AS sgn
  FROM hedge_trades
), o AS (
  SELECT d.as_of_date, t.* FROM d JOIN t ON CAST(t.trade_ts AS DATE) <= d.as_of_date
   AND (t.pairoff_ts IS NULL OR CAST(t.pairoff_ts AS DATE) > d.as_of_date)
), mk AS (
  SELECT d.as_of_date, trim(m.coupon_bucket) AS coupon_bucket, m.tba_price_pts, m.tba_eff_duration
  FROM d JOIN tba_marks m ON m.print_ts IS NULL AND m.as_of_date <= d.as_of_date
  QUALIFY row_number() OVER (PARTITION BY d.as_of_date, trim(m.coupon_bucket)
                             ORDER BY m.as_of_date DESC, m.tba_price_pts DESC, m.tba_eff_duration DESC NULLS LAST) = 1
)
SELECT o.as_of_date, o.trade_id, o.coupon_bucket, o.side, o.sgn * CAST(o.notional AS DOUBLE) AS short_usd,
       mk.tba_price_pts AS mark_pts, mk.tba_eff_duration AS duration,
       o.sgn * CAST(o.notional AS DOUBLE) * CAST(o.price_pts - mk.tba_price_pts AS DOUBLE) / 100 AS lot_mtm_usd,
       o.sgn * CAST(o.notional AS DOUBLE) * CAST(mk.tba_eff_duration AS DOUBLE) / 10000 AS lot_dv01_usd
FROM o LEFT JOIN mk ON mk.as_of_date = o.as_of_date AND mk.coupon_bucket = o.coupon_bucket
