-- Fund rate of the day's resolutions per cell against the previous day's PT (min 20 resolutions).
-- uses: _lock_book[A=2026-09-10;S0=2026-09-10;S1=2026-09-10] AS sod
WITH r AS (
  SELECT lower(trim(l.channel)) AS channel, lower(trim(l.purpose)) AS purpose, trim(l.product) AS product, lower(trim(e.event_type)) AS et
  FROM (SELECT DISTINCT ON (event_id) * FROM lock_events) e LEFT JOIN rate_locks l ON l.lock_id = e.lock_id
  WHERE lower(trim(e.event_type)) IN ('fund', 'fallout') AND CAST(e.event_ts AS DATE) = DATE '2026-09-11'
), g AS (
  SELECT channel, purpose, product, count(*) AS n_resolved, CAST(count(*) FILTER (WHERE et = 'fund') AS DOUBLE) / count(*) AS run_rate FROM r GROUP BY ALL
), s AS (
  SELECT channel, purpose, product, sum(pt_weighted_upb) / sum(CAST(upb AS DOUBLE)) AS sod_pt FROM sod
  WHERE as_of_date = DATE '2026-09-10' AND status IN ('locked','approved','ctc','scheduled') GROUP BY ALL
)
SELECT g.channel, g.purpose, g.product, n_resolved, run_rate, sod_pt, CASE WHEN n_resolved >= 20 THEN run_rate END AS overlay_pt,
       n_resolved >= 20 AS applied
FROM g LEFT JOIN s ON g.channel IS NOT DISTINCT FROM s.channel AND g.purpose IS NOT DISTINCT FROM s.purpose AND g.product IS NOT DISTINCT FROM s.product
