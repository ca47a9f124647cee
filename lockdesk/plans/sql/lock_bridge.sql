-- Seven components and the residual of each lock's daily change in econ.
-- uses: lock_transitions
WITH z AS (
  SELECT as_of_date, lock_id, channel, transition_class AS c,
         coalesce(u0, 0) AS u0, coalesce(p0, 0) AS p0, coalesce(x0, 0) AS x0, coalesce(b0, 0) AS b0, coalesce(l0, 0) AS l0,
         coalesce(econ0, 0) AS e0, coalesce(u1, 0) AS u1, coalesce(p1, 0) AS p1, coalesce(x1, 0) AS x1,
         coalesce(b1, 0) AS b1, coalesce(l1, 0) AS l1, coalesce(econ1, 0) AS e1
  FROM lock_transitions
), k AS (
  SELECT *,
    CASE WHEN c IN ('new_lock', 'new_hfs') THEN e1 ELSE 0 END AS pnl_new_locks,
    CASE WHEN c = 'fallout' THEN -e0 ELSE 0 END AS pnl_fallout,
    CASE WHEN c = 'funded_stay' THEN u0 * (1 - p0) * (x0 - b0) / 100 ELSE 0 END AS pnl_fund_pt_stepup,
    CASE WHEN c IN ('lock_continuing', 'hfs_continuing', 'funded_stay') THEN u0 * p0 * (x1 - x0) / 100 ELSE 0 END AS pnl_market,
    CASE WHEN c = 'lock_continuing' THEN u0 * (p1 - p0) * (x1 - b1) / 100 ELSE 0 END AS pnl_pt_revision,
    CASE WHEN c IN ('lock_continuing', 'hfs_continuing') THEN (u1 - u0) * p1 * (x1 - b1) / 100 ELSE 0 END AS pnl_upb_change,
    CASE WHEN c IN ('lock_continuing', 'hfs_continuing', 'funded_stay') AND (b0 <> b1 OR l0 <> l1)
         THEN u1 * p1 * (b0 - b1) / 100 ELSE 0 END AS pnl_renego
  FROM z
)
SELECT as_of_date, lock_id, channel, c AS transition_class, e0 AS econ0, e1 AS econ1, e1 - e0 AS d_econ,
       pnl_new_locks, pnl_fallout, pnl_fund_pt_stepup, pnl_market, pnl_pt_revision, pnl_upb_change, pnl_renego,
       (e1 - e0) - (pnl_new_locks + pnl_fallout + pnl_fund_pt_stepup + pnl_market + pnl_pt_revision + pnl_upb_change + pnl_renego) AS pnl_residual,
       CASE WHEN c = 'funded_out' THEN (e1 - e0) - (pnl_new_locks + pnl_fallout + pnl_fund_pt_stepup + pnl_market
            + pnl_pt_revision + pnl_upb_change + pnl_renego) ELSE 0 END AS residual_funded_out
FROM k
