-- Realized hedge cash per pair-off date.
SELECT CAST(pairoff_ts AS DATE) AS pairoff_date, count(*) AS n_trades,
       sum(CASE upper(trim(side)) WHEN 'SELL' THEN 1 WHEN 'BUY' THEN -1 END * CAST(notional AS DOUBLE)
           * CAST(price_pts - pairoff_price_pts AS DOUBLE) / 100) AS pairoff_usd
FROM hedge_trades WHERE pairoff_ts IS NOT NULL AND pairoff_price_pts IS NOT NULL GROUP BY 1
