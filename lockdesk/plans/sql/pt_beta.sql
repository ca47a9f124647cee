-- Per-channel OLS slope of the funded outcome on price move, 0 at (near) zero variance.
-- params: A=2026-09-11
-- uses: pt_resolved_locks
SELECT DATE '{A}' AS as_of_date, channel, count(*) AS n_locks, CAST(sum(original_upb) AS DECIMAL(28,2)) AS locked_upb,
       avg(CAST(funded_ind AS DOUBLE)) AS mean_funded, avg(CAST(price_move_pts AS DOUBLE)) AS mean_move,
       CASE WHEN coalesce(var_pop(CAST(price_move_pts AS DOUBLE)), 0) < 1e-8 THEN 0.0
            ELSE covar_pop(CAST(funded_ind AS DOUBLE), CAST(price_move_pts AS DOUBLE)) / var_pop(CAST(price_move_pts AS DOUBLE)) END AS beta
FROM pt_resolved_locks GROUP BY channel
