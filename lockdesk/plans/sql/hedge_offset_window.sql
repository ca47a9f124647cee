-- Hedge offset from the mark change alone over 2026-09-02..2026-09-11.
-- uses: attribution_daily AS ad, position_rollup AS pr
WITH j AS (
  SELECT a.as_of_date, a.pnl_market + a.pnl_pt_revision AS pipeline_move_usd, p.hedge_mtm_usd
  FROM ad a JOIN pr p USING (as_of_date) WHERE a.as_of_date > DATE '2026-09-01' AND a.as_of_date <= DATE '2026-09-11'
)
SELECT as_of_date, pipeline_move_usd, hedge_mtm_usd, hedge_mtm_usd - lag(hedge_mtm_usd) OVER (ORDER BY as_of_date) AS d_hedge_mtm_usd,
       CASE WHEN pipeline_move_usd = 0 THEN NULL ELSE -(hedge_mtm_usd - lag(hedge_mtm_usd) OVER (ORDER BY as_of_date)) / pipeline_move_usd END AS offset_ratio
FROM j
