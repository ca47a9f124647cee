-- Training rows of the pull-through model at business date A (trailing twelve months).
-- params: A=2026-09-11
WITH cand AS (
  SELECT lock_id, lock_ts, expire_ts, original_upb, lock_net_price AS h_lock, lower(trim(channel)) AS channel,
         lower(trim(purpose)) AS purpose, trim(product) AS product, lower(trim(status)) AS h_status
  FROM rate_locks
  WHERE lock_ts >= TIMESTAMPTZ '{A12} 00:00:00+00' AND lock_ts < TIMESTAMPTZ '{A1} 00:00:00+00'
), h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire
  FROM lock_status_history WHERE status_ts < TIMESTAMPTZ '{A1} 00:00:00+00'
), rk AS (
  SELECT *, coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], status), 0) AS rnk FROM h
), asof_state AS (
  SELECT lock_id, status FROM (
    SELECT lock_id, status, row_number() OVER (PARTITION BY lock_id ORDER BY status_ts DESC, rnk DESC,
           net_price_current DESC NULLS LAST, upb DESC NULLS LAST, status DESC, days_to_expire DESC NULLS LAST) AS rn
    FROM rk) WHERE rn = 1
), fund AS (
  SELECT lock_id, min(fund_ts) AS fund_ts FROM funded_loans
  WHERE fund_ts < TIMESTAMPTZ '{A1} 00:00:00+00' AND lock_id IS NOT NULL GROUP BY lock_id
), res AS (
  SELECT c.*, f.fund_ts, CASE WHEN f.fund_ts IS NOT NULL THEN 1 ELSE 0 END AS funded_ind,
         coalesce(f.fund_ts, c.expire_ts) AS resolve_ts
  FROM cand c LEFT JOIN fund f USING (lock_id) LEFT JOIN asof_state a USING (lock_id)
  WHERE f.fund_ts IS NOT NULL OR c.expire_ts < TIMESTAMPTZ '{A1} 00:00:00+00'
     OR coalesce(a.status, c.h_status) IN ('fallen_out', 'expired', 'funded', 'sold')
), st AS (
  SELECT * FROM (
    SELECT rk.lock_id, rk.status, rk.days_to_expire, rk.net_price_current,
           row_number() OVER (PARTITION BY rk.lock_id ORDER BY rk.status_ts DESC, rk.rnk DESC,
             rk.net_price_current DESC NULLS LAST, rk.upb DESC NULLS LAST, rk.status DESC, rk.days_to_expire DESC NULLS LAST) AS rn
    FROM rk JOIN res ON rk.lock_id = res.lock_id
    WHERE rk.status IN ('locked', 'approved', 'ctc', 'scheduled') AND rk.status_ts < res.resolve_ts) WHERE rn = 1
), m AS (
  SELECT res.lock_id, res.funded_ind, res.resolve_ts, coalesce(st.status, 'locked') AS status, res.channel, res.purpose,
         res.product, coalesce(st.days_to_expire, 15) AS days_to_expire,
         CAST(coalesce(st.net_price_current - res.h_lock, 0) AS DECIMAL(12,6)) AS price_move_pts, res.original_upb
  FROM res LEFT JOIN st USING (lock_id)
)
SELECT lock_id, funded_ind, resolve_ts, status, channel, purpose, product, days_to_expire, price_move_pts,
       CASE WHEN price_move_pts <= -0.75 THEN 'itm_deep' WHEN price_move_pts <= -0.25 THEN 'itm'
            WHEN price_move_pts <= 0.25 THEN 'atm' WHEN price_move_pts <= 0.75 THEN 'otm' ELSE 'otm_deep' END AS rate_itm_bucket,
       original_upb
FROM m
