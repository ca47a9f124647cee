-- The 2026-09-11 book by pull-through source.
-- uses: lock_snapshots
SELECT pt_source, count(*) AS n_locks, sum(CAST(upb AS DOUBLE)) AS upb_usd, sum(pt_weighted_upb) AS ptwlv_usd, avg(pt) AS mean_pt
FROM lock_snapshots WHERE as_of_date = DATE '2026-09-11' GROUP BY pt_source
