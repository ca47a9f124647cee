-- What the best quoted route would have paid over the route taken, per sale.
WITH q AS (
  SELECT s.sale_id, upper(trim(s.route)) AS taken, upper(trim(e.route)) AS route, e.net_price_pts AS price
  FROM loan_sales s JOIN execution_quotes e ON e.loan_id = s.loan_id AND e.net_price_pts IS NOT NULL
   AND CAST(e.quote_ts AS TIMESTAMP) < CAST(s.sale_date + 1 AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY s.sale_id, upper(trim(e.route)) ORDER BY e.quote_ts DESC, e.net_price_pts DESC) = 1
), b AS (
  SELECT sale_id, route AS best_route, price AS best_price_pts FROM q
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY price DESC, route = taken DESC, route) = 1
)
SELECT s.sale_id, s.loan_id, s.sale_date, upper(trim(s.route)) AS taken_route, t.price AS taken_price_pts, b.best_route,
       b.best_price_pts, b.best_price_pts - t.price AS missed_pts,
       CAST(s.sold_upb AS DOUBLE) * CAST(b.best_price_pts - t.price AS DOUBLE) / 100 AS missed_usd
FROM loan_sales s LEFT JOIN b USING (sale_id) LEFT JOIN q t ON t.sale_id = s.sale_id AND t.route = t.taken
