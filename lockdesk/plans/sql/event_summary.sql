-- Event counts by type with a total row.
-- uses: soft_fallout, enrich_lock_events
WITH s AS (SELECT s.*, e.renego_cost_usd FROM soft_fallout s JOIN enrich_lock_events e USING (event_id))
SELECT event_type, count(*) AS n_events, count(*) FILTER (WHERE soft_fallout_candidate) AS n_soft_candidate,
       count(*) FILTER (WHERE soft_fallout_econ_ind) AS n_soft_econ, sum(renego_cost_usd) AS renego_cost_usd
FROM s GROUP BY event_type
UNION ALL
SELECT 'total', count(*), count(*) FILTER (WHERE soft_fallout_candidate), count(*) FILTER (WHERE soft_fallout_econ_ind), sum(renego_cost_usd) FROM s
