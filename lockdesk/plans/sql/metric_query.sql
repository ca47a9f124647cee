-- The dashboard's four requests, each grouped from the sales themselves.
-- uses: _gos_lock
WITH g AS (
  SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, CAST(date_trunc('month', CAST(lock_ts AS DATE)) AS DATE) AS lock_month,
         CAST(sold_upb AS DOUBLE) AS u FROM _gos_lock
), a AS (
  SELECT 'by_month' AS request, sale_month, NULL AS lock_month, NULL AS channel, NULL AS product, NULL AS purpose,
         unnest(['sold_upb', 'gos_usd', 'gos_bps']) AS measure, unnest([sum(u), sum(gos_usd), 10000 * sum(gos_usd) / sum(u)]) AS value
  FROM g GROUP BY g.sale_month
  UNION ALL
  SELECT 'by_desk', NULL, NULL, channel, product, NULL, unnest(['gos_bps', 'slippage_bps', 'srp_bps']),
         unnest([10000 * sum(gos_usd) / sum(u), 100 * sum(u * slippage_pts) / sum(u), 100 * sum(u * srp) / sum(u)])
  FROM g GROUP BY g.channel, g.product
  UNION ALL
  SELECT 'by_vintage', NULL, lock_month, NULL, NULL, purpose, unnest(['locked_margin_bps', 'hedge_bps', 'carry_bps']),
         unnest([100 * sum(u * (p_lock - p_buy)) / sum(u), 100 * sum(u * pairoff_pts) / sum(u), 100 * sum(u * carry_pts) / sum(u)])
  FROM g GROUP BY g.lock_month, g.purpose
  UNION ALL
  SELECT 'overall', NULL, NULL, NULL, NULL, NULL,
         unnest(['sold_upb', 'gos_usd', 'gos_bps', 'locked_margin_bps', 'slippage_bps', 'hedge_bps', 'carry_bps', 'srp_bps']),
         unnest([sum(u), sum(gos_usd), 10000 * sum(gos_usd) / sum(u), 100 * sum(u * (p_lock - p_buy)) / sum(u), 100 * sum(u * slippage_pts) / sum(u),
                 100 * sum(u * pairoff_pts) / sum(u), 100 * sum(u * carry_pts) / sum(u), 100 * sum(u * srp) / sum(u)]) FROM g
)
SELECT * FROM a
