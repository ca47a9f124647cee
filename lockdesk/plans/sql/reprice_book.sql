-- The 2026-09-11 book revalued with UMBS 30-year coupons up a quarter point and Ginnie 30-year down a quarter.
-- uses: lock_asof, lock_risk
WITH r AS (
  SELECT k.lock_id, k.coupon_bucket, k.pt_weighted_upb AS w, k.econ_usd,
         CAST(coalesce(a.net_price_current, a.lock_net_price) AS DOUBLE) AS p_now, CAST(a.borrower_buy_price AS DOUBLE) AS p_buy,
         CAST(a.lock_net_price AS DOUBLE) AS p_lock,
         CASE WHEN k.coupon_bucket LIKE 'UMBS\_30%' ESCAPE '\' THEN 0.25 WHEN k.coupon_bucket LIKE 'G2\_30%' ESCAPE '\' THEN -0.25 ELSE 0.0 END AS bump
  FROM lock_risk k JOIN lock_asof a USING (lock_id)
)
SELECT lock_id, coupon_bucket, bump AS bump_pts, p_now + bump AS bumped_price_pts, econ_usd,
       w * (p_now + bump - p_buy) / 100 AS econ_bumped_usd, w * (p_now + bump - p_lock) / 100 AS mtm_bumped_usd,
       w * (p_now + bump - p_buy) / 100 - econ_usd AS delta_econ_usd
FROM r
