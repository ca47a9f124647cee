-- Best route per loan from each route's latest priced quote.
WITH q AS (
  SELECT loan_id, trim(route) AS route, quote_ts, net_price_pts, includes_msr FROM execution_quotes WHERE net_price_pts IS NOT NULL
), lr AS (
  SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY loan_id, route ORDER BY quote_ts DESC, net_price_pts DESC, includes_msr DESC) = 1
), rk AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY net_price_pts DESC, route) AS rn,
         count(*) OVER (PARTITION BY loan_id) AS n_routes FROM lr
)
SELECT a.loan_id, a.route AS best_route, a.net_price_pts AS best_net_price_pts, a.quote_ts, a.includes_msr, a.n_routes,
       b.net_price_pts AS runner_up_price_pts
FROM rk a LEFT JOIN rk b ON b.loan_id = a.loan_id AND b.rn = 2 WHERE a.rn = 1
