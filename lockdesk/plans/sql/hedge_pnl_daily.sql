-- Change in hedge MTM since the previous position date plus pair-off cash booked to the date.
-- uses: position_rollup, pairoff_pnl
WITH r AS (
  SELECT as_of_date, hedge_mtm_usd, lag(as_of_date) OVER (ORDER BY as_of_date) AS prev_date,
         lag(hedge_mtm_usd) OVER (ORDER BY as_of_date) AS prev_mtm FROM position_rollup
)
SELECT r.as_of_date, r.prev_date, coalesce(r.hedge_mtm_usd, 0) - coalesce(r.prev_mtm, 0) AS d_hedge_mtm_usd,
       coalesce((SELECT sum(pairoff_usd) FROM pairoff_pnl p WHERE p.pairoff_date > r.prev_date AND p.pairoff_date <= r.as_of_date), 0) AS pairoff_usd,
       coalesce(r.hedge_mtm_usd, 0) - coalesce(r.prev_mtm, 0)
         + coalesce((SELECT sum(pairoff_usd) FROM pairoff_pnl p WHERE p.pairoff_date > r.prev_date AND p.pairoff_date <= r.as_of_date), 0) AS hedge_pnl_usd
FROM r WHERE r.prev_date IS NOT NULL
