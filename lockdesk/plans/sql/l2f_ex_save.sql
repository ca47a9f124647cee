-- Lock-to-fund per channel as funded and net of concession saves.
-- uses: pt_resolved_locks, _events_enriched
WITH saved AS (
  SELECT DISTINCT lock_id FROM _events_enriched WHERE event_ts < TIMESTAMPTZ '2026-09-12 00:00:00+00' AND margin_give_pts <= -0.25
)
SELECT channel, count(*) AS n_resolved, count(*) FILTER (WHERE funded_ind = 1) AS n_funded,
       count(*) FILTER (WHERE funded_ind = 1 AND s.lock_id IS NOT NULL) AS n_saved,
       CAST(count(*) FILTER (WHERE funded_ind = 1) AS DOUBLE) / count(*) AS l2f_as_funded,
       CAST(count(*) FILTER (WHERE funded_ind = 1) - count(*) FILTER (WHERE funded_ind = 1 AND s.lock_id IS NOT NULL) AS DOUBLE) / count(*) AS l2f_ex_save
FROM pt_resolved_locks r LEFT JOIN saved s USING (lock_id) GROUP BY channel
