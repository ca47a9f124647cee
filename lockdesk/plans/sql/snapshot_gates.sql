-- Six quality gates per spine date.
-- params: S0=2026-09-06, S1=2026-09-11
-- uses: lock_snapshots, daily_position, position_rollup
WITH d AS (
  SELECT CAST(x AS DATE) AS as_of_date FROM unnest(generate_series(TIMESTAMP '{S0}', TIMESTAMP '{S1}', INTERVAL 1 DAY)) t(x)
), s AS (
  SELECT as_of_date, count(*) AS n_rows, count(*) FILTER (WHERE status IN ('locked','approved','ctc','scheduled')) AS n_open,
         count(*) FILTER (WHERE status IN ('locked','approved','ctc','scheduled') AND pt_source = 'default') AS n_default,
         count(*) FILTER (WHERE upb IS NULL OR upb <= 0) AS n_bad_upb, count(*) FILTER (WHERE pt < 0.05 OR pt > 1) AS n_bad_pt
  FROM lock_snapshots GROUP BY as_of_date
), j AS (
  SELECT d.as_of_date, coalesce(s.n_rows, 0) AS n_rows, CASE WHEN coalesce(s.n_open, 0) = 0 THEN 0.0 ELSE s.n_default / s.n_open END AS share,
         coalesce(s.n_bad_upb, 0) AS bad_upb, coalesce(s.n_bad_pt, 0) AS bad_pt,
         CASE WHEN coalesce(p.ptwlv_usd, 0) = 0 THEN NULL ELSE abs(coalesce(c.ptwlv_usd, 0) - p.ptwlv_usd) / p.ptwlv_usd END AS shock,
         r.pt_coverage
  FROM d LEFT JOIN s USING (as_of_date) LEFT JOIN daily_position c ON c.as_of_date = d.as_of_date
  LEFT JOIN daily_position p ON p.as_of_date = d.as_of_date - 1 LEFT JOIN position_rollup r ON r.as_of_date = d.as_of_date
)
SELECT as_of_date, 'no_rows' AS gate, 'FAIL' AS severity, n_rows > 0 AS passed, CAST(n_rows AS DOUBLE) AS observed FROM j
UNION ALL SELECT as_of_date, 'default_pt_share', 'FAIL', share < 0.20, share FROM j
UNION ALL SELECT as_of_date, 'nonpositive_upb', 'FAIL', bad_upb = 0, CAST(bad_upb AS DOUBLE) FROM j
UNION ALL SELECT as_of_date, 'pt_out_of_range', 'FAIL', bad_pt = 0, CAST(bad_pt AS DOUBLE) FROM j
UNION ALL SELECT as_of_date, 'ptwlv_shock', 'FAIL', coalesce(shock < 0.35, TRUE), shock FROM j
UNION ALL SELECT as_of_date, 'pt_coverage_band', 'WARN', coalesce(pt_coverage >= 0.70 AND pt_coverage <= 1.20, FALSE), pt_coverage FROM j
