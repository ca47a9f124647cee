-- Published grid at business date A: shrunk leaves plus raw parent rows with a null ITM bucket.
-- params: A=2026-09-11
-- uses: pt_cells, pt_shrink
SELECT DATE '{A}' AS as_of_date, status, channel, purpose, product, rate_itm_bucket, n_locks,
       CAST(round(pt_raw, 6) AS DECIMAL(8,6)) AS pt_raw, CAST(round(pt_parent, 6) AS DECIMAL(8,6)) AS pt_parent,
       CAST(round(pt_shrunk, 6) AS DECIMAL(8,6)) AS pt_forecast
FROM pt_shrink
UNION ALL
SELECT DATE '{A}', status, channel, purpose, product, NULL, n_locks, CAST(round(pt_vol, 6) AS DECIMAL(8,6)),
       CAST(NULL AS DECIMAL(8,6)), CAST(round(pt_vol, 6) AS DECIMAL(8,6))
FROM pt_cells WHERE cell_level = 'no_itm'
