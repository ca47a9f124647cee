-- Open and funded locks of 2026-09-11 scored on that day's grid.
-- uses: lock_risk
SELECT lock_id, status, pt, pt_source, pt_n, pt_weighted_upb FROM lock_risk
