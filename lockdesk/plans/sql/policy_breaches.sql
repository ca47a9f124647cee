-- PT coverage band and net DV01 limit tests per date.
-- uses: position_rollup
SELECT as_of_date, 'pt_coverage_band' AS test, pt_coverage AS observed, 0.70 AS low, 1.20 AS high,
       pt_coverage IS NULL OR pt_coverage < 0.70 OR pt_coverage > 1.20 AS breached FROM position_rollup
UNION ALL
SELECT as_of_date, 'net_dv01_limit', net_dv01_pct, -0.05, 0.05, net_dv01_pct IS NULL OR abs(net_dv01_pct) > 0.05 FROM position_rollup
