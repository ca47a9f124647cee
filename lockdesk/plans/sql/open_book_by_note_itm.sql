-- The 2026-09-11 book by channel, note structure and ITM bucket.
-- uses: lock_snapshots, lock_eligibility
SELECT s.channel, e.note_structure, s.itm_bucket, count(*) AS n_locks, sum(CAST(s.upb AS DOUBLE)) AS upb_usd,
       sum(s.pt_weighted_upb) AS ptwlv_usd, sum(s.econ_usd) AS econ_usd, avg(s.pt) AS mean_pt,
       avg(CASE WHEN s.pt_source = 'default' THEN 1.0 ELSE 0.0 END) AS default_pt_share
FROM lock_snapshots s LEFT JOIN lock_eligibility e USING (lock_id) WHERE s.as_of_date = DATE '2026-09-11' GROUP BY ALL
