-- Flow tape per print of 2026-09-11 with running totals.
-- uses: assign_prints
WITH e AS (
  SELECT a.*, CAST(ev.upb AS DOUBLE) AS upb FROM assign_prints a JOIN (SELECT DISTINCT ON (event_id) event_id, upb FROM lock_events) ev USING (event_id)
  WHERE a.print_ts > TIMESTAMPTZ '2026-09-11 00:00:00+00' AND a.print_ts <= TIMESTAMPTZ '2026-09-12 00:00:00+00'
    AND a.event_type IN ('lock', 'relock', 'fallout', 'fund', 'renegotiate')
), g AS (
  SELECT print_ts, count(*) FILTER (WHERE event_type IN ('lock', 'relock')) AS new_locks,
         coalesce(sum(upb) FILTER (WHERE event_type IN ('lock', 'relock')), 0) AS new_lock_upb,
         count(*) FILTER (WHERE event_type = 'fallout') AS fallouts, coalesce(sum(upb) FILTER (WHERE event_type = 'fallout'), 0) AS fallout_upb,
         count(*) FILTER (WHERE event_type = 'fund') AS fundings, coalesce(sum(upb) FILTER (WHERE event_type = 'fund'), 0) AS funding_upb,
         count(*) FILTER (WHERE event_type = 'renegotiate') AS renegotiations
  FROM e GROUP BY print_ts
)
SELECT *, sum(new_locks) OVER w AS cum_new_locks, sum(new_lock_upb) OVER w AS cum_new_lock_upb, sum(fallouts) OVER w AS cum_fallouts,
       sum(fallout_upb) OVER w AS cum_fallout_upb, sum(fundings) OVER w AS cum_fundings, sum(funding_upb) OVER w AS cum_funding_upb,
       sum(renegotiations) OVER w AS cum_renegotiations
FROM g WINDOW w AS (ORDER BY print_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
