-- Daily position metrics with ratios in percent.
-- uses: position_rollup
SELECT as_of_date, gross_locked_upb AS locked_upb, ptwlv_usd, hfs_upb_usd, net_mtm_usd, 100 * pt_coverage AS pt_coverage_pct,
       100 * duration_coverage AS duration_coverage_pct, 100 * net_dv01_pct AS net_dv01_pct
FROM position_rollup
