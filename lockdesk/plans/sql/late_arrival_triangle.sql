-- Events of each day and type that had arrived after 0 to 5 days, for cells known by 2026-09-11.
WITH e AS (
  SELECT CAST(event_ts AS DATE) AS event_date, lower(trim(event_type)) AS event_type, upb,
         greatest(date_diff('day', CAST(event_ts AS DATE), CAST(ingested_ts AS DATE)), 0) AS lag
  FROM (SELECT DISTINCT ON (event_id) * FROM lock_events)
), g AS (SELECT event_date, event_type, count(*) FILTER (WHERE lag > 5) AS n_missed FROM e GROUP BY ALL)
SELECT g.event_date, g.event_type, CAST(l.n AS INT) AS lag_days, count(e.lag) AS n_events,
       CAST(coalesce(sum(e.upb), 0) AS DECIMAL(28,2)) AS upb_usd, g.n_missed
FROM g JOIN range(6) l(n) ON g.event_date + CAST(l.n AS INT) <= DATE '2026-09-11'
LEFT JOIN e ON e.event_date = g.event_date AND e.event_type = g.event_type AND e.lag <= l.n
GROUP BY g.event_date, g.event_type, l.n, g.n_missed
