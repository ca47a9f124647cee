-- Desk position per spine date.
-- uses: lock_snapshots
SELECT as_of_date,
  coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN CAST(upb AS DOUBLE) END), 0) AS gross_locked_upb,
  coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN pt_weighted_upb END), 0) AS ptwlv_usd,
  coalesce(sum(CASE WHEN status = 'funded' THEN CAST(upb AS DOUBLE) END), 0) AS hfs_upb_usd,
  coalesce(sum(CASE WHEN status IN ('locked','approved','ctc','scheduled') THEN pt_weighted_upb END), 0)
    + coalesce(sum(CASE WHEN status = 'funded' THEN CAST(upb AS DOUBLE) END), 0) AS hedgeable_usd,
  coalesce(sum(pipeline_mtm_usd), 0) AS pipeline_mtm_usd, coalesce(sum(econ_usd), 0) AS econ_usd,
  coalesce(sum(pipeline_dv01_usd), 0) AS pipeline_dv01_usd
FROM lock_snapshots GROUP BY as_of_date
