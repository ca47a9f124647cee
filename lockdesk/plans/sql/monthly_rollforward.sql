-- Opening to closing balances per month and channel: the state of every lock at both month ends, side by side.
-- params: M0=2025-08-01, M1=2026-08-01
WITH e AS (
  SELECT CAST(x AS DATE) AS month FROM unnest(generate_series(DATE '{M0}' - INTERVAL 1 MONTH, TIMESTAMP '{M1}', INTERVAL 1 MONTH)) t(x)
), h AS (
  SELECT e.month, s.lock_id, lower(trim(s.status)) AS status, s.upb
  FROM e JOIN lock_status_history s ON CAST(s.status_ts AS TIMESTAMP) < e.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (
    PARTITION BY e.month, s.lock_id
    ORDER BY s.status_ts DESC,
             coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], lower(trim(s.status))), 0) DESC,
             s.net_price_current DESC NULLS LAST, s.upb DESC NULLS LAST) = 1
), a AS (
  SELECT e.month, l.lock_id, lower(trim(l.channel)) AS channel, coalesce(h.status, lower(trim(l.status))) AS status,
         coalesce(h.upb, l.original_upb) AS upb
  FROM e JOIN rate_locks l ON CAST(l.lock_ts AS TIMESTAMP) < e.month + INTERVAL 1 MONTH
  LEFT JOIN h ON h.month = e.month AND h.lock_id = l.lock_id
), p AS (
  SELECT n.*, o.status AS was, o.upb AS had, o.lock_id IS NULL AS absent,
         n.status IN ('locked', 'approved', 'ctc', 'scheduled') AS is_open,
         coalesce(o.status IN ('locked', 'approved', 'ctc', 'scheduled'), FALSE) AS was_open
  FROM a n LEFT JOIN a o ON o.lock_id = n.lock_id AND o.month = n.month - INTERVAL 1 MONTH
  WHERE n.month >= DATE '{M0}'
), g AS (
  SELECT month, channel,
         coalesce(sum(had) FILTER (was_open), 0) AS open_start, coalesce(sum(upb) FILTER (absent), 0) AS new_locks,
         coalesce(sum(upb) FILTER (status IN ('fallen_out', 'expired') AND (absent OR was_open)), 0) AS fallout,
         coalesce(sum(upb) FILTER (status IN ('funded', 'sold') AND (absent OR was_open)), 0) AS fundings,
         coalesce(sum(upb) FILTER (is_open), 0) AS open_end, coalesce(sum(had) FILTER (was = 'funded'), 0) AS hfs_start,
         coalesce(sum(upb) FILTER (status = 'sold' AND was IS DISTINCT FROM 'sold'), 0) AS sales,
         coalesce(sum(upb) FILTER (status = 'funded'), 0) AS hfs_end
  FROM p GROUP BY ALL
)
SELECT month, channel, open_start, new_locks, fallout, fundings, open_end - open_start - new_locks + fallout + fundings AS open_other,
       open_end, hfs_start, sales, hfs_end - hfs_start - fundings + sales AS hfs_other, hfs_end
FROM g
