-- Distinct events with TBA price at event and lock, market move and margin give, plus channel and fees.
-- uses: _marks_at
WITH ev AS (
  SELECT DISTINCT ON (event_id) * FROM lock_events
), e AS (
  SELECT ev.*, lower(trim(ev.event_type)) AS et, trim(l.coupon_bucket) AS coupon, l.lock_ts, lower(trim(l.channel)) AS channel
  FROM ev LEFT JOIN rate_locks l ON l.lock_id = ev.lock_id
), a AS (
  SELECT e.*, m.tba_price_pts AS tba_price_at_event FROM e ASOF LEFT JOIN _marks_at m ON m.coupon_bucket = e.coupon AND e.event_ts >= m.mark_time
), b AS (
  SELECT a.*, m.tba_price_pts AS tba_at_lock FROM a ASOF LEFT JOIN _marks_at m ON m.coupon_bucket = a.coupon AND a.lock_ts >= m.mark_time
)
SELECT event_id, lock_id, et AS event_type, event_ts, ingested_ts, lower(trim(status_before)) AS status_before,
       lower(trim(status_after)) AS status_after, tba_price_at_event,
       CAST(tba_price_at_event - tba_at_lock AS DECIMAL(12,6)) AS price_move_at_event,
       CAST((lock_net_after - borrower_buy_after) - (lock_net_before - borrower_buy_before) AS DECIMAL(12,6)) AS margin_give_pts,
       CASE WHEN et = 'renegotiate' THEN CAST(upb AS DOUBLE) * CAST((lock_net_after - borrower_buy_after) - (lock_net_before - borrower_buy_before) AS DOUBLE) / 100
            ELSE 0 END AS renego_cost_usd,
       channel, fee_policy_usd, fee_charged_usd, soft_fallout_ind, upb
FROM b
