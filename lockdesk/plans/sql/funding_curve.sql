-- Shares of locks open, funded and fallen out by day since lock; every lock is counted on every day that it was watched.
-- params: A=2026-09-11
WITH RECURSIVE f AS (
  SELECT lock_id, CAST(min(CAST(fund_ts AS TIMESTAMP)) AS DATE) AS d FROM funded_loans WHERE CAST(fund_ts AS TIMESTAMP) < TIMESTAMP '{A1}' GROUP BY 1
), x AS (
  SELECT lock_id, CAST(min(CAST(status_ts AS TIMESTAMP)) AS DATE) AS d FROM lock_status_history
  WHERE lower(trim(status)) IN ('fallen_out', 'expired') AND CAST(status_ts AS TIMESTAMP) < TIMESTAMP '{A1}' GROUP BY 1
), l AS (
  SELECT lower(trim(r.channel)) AS channel,
         greatest(date_diff('day', CAST(CAST(r.lock_ts AS TIMESTAMP) AS DATE), coalesce(least(f.d, x.d), DATE '{A}')), 0) AS days,
         CASE WHEN f.d IS NOT NULL AND (x.d IS NULL OR f.d <= x.d) THEN 'funded' WHEN x.d IS NOT NULL THEN 'fallout' END AS ending
  FROM rate_locks r LEFT JOIN f USING (lock_id) LEFT JOIN x USING (lock_id) WHERE CAST(r.lock_ts AS TIMESTAMP) < TIMESTAMP '{A1}'
), c AS (
  SELECT l.channel, g.day, count(*) AS at_risk, count(*) FILTER (days = day AND ending = 'funded') AS n_funded,
         count(*) FILTER (days = day AND ending = 'fallout') AS n_fallout
  FROM l, LATERAL (SELECT unnest(generate_series(0, l.days)) AS day) g GROUP BY ALL
), r AS (
  SELECT channel, CAST(-1 AS BIGINT) AS day, CAST(0 AS BIGINT) AS at_risk, CAST(0 AS BIGINT) AS n_funded, CAST(0 AS BIGINT) AS n_fallout,
         CAST(1 AS DOUBLE) AS open_share, CAST(0 AS DOUBLE) AS funded_share, CAST(0 AS DOUBLE) AS fallout_share
  FROM (SELECT DISTINCT channel FROM c)
  UNION ALL
  SELECT c.channel, c.day, c.at_risk, c.n_funded, c.n_fallout, r.open_share * (1 - (c.n_funded + c.n_fallout) / c.at_risk),
         r.funded_share + r.open_share * c.n_funded / c.at_risk, r.fallout_share + r.open_share * c.n_fallout / c.at_risk
  FROM r JOIN c ON c.channel IS NOT DISTINCT FROM r.channel AND c.day = r.day + 1
)
SELECT * FROM r WHERE day >= 0
