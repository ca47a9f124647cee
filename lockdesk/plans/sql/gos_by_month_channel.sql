-- GOS by sale month and channel, sales from 2026-03-01 to 2026-09-11.
-- uses: _gos_lock
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, channel, count(*) AS n_sales, sum(CAST(sold_upb AS DOUBLE)) AS sold_upb,
       sum(gos_usd) AS gos_usd, 10000 * sum(gos_usd) / sum(CAST(sold_upb AS DOUBLE)) AS gos_bps,
       100 * sum(CAST(sold_upb AS DOUBLE) * (p_lock - p_buy)) / sum(CAST(sold_upb AS DOUBLE)) AS locked_margin_bps,
       100 * sum(CAST(sold_upb AS DOUBLE) * slippage_pts) / sum(CAST(sold_upb AS DOUBLE)) AS slippage_bps
FROM _gos_lock WHERE sale_date >= DATE '2026-03-01' AND sale_date <= DATE '2026-09-11' GROUP BY ALL
