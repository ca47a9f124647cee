-- Cumulative extension giveaway less renegotiation cost per print of 2026-09-11 against a 50,000 budget.
-- uses: _events_enriched
WITH e AS (
  SELECT to_timestamp(ceil(epoch(greatest(event_ts, ingested_ts)) / 900) * 900) AS print_ts,
         CASE WHEN event_type = 'extend' THEN coalesce(CAST(fee_policy_usd AS DOUBLE), 0) - coalesce(CAST(fee_charged_usd AS DOUBLE), 0) ELSE 0 END
         - CASE WHEN event_type = 'renegotiate' THEN renego_cost_usd ELSE 0 END AS leak
  FROM _events_enriched WHERE event_type IN ('extend', 'renegotiate')
), g AS (
  SELECT print_ts, sum(leak) AS leakage_usd FROM e
  WHERE print_ts > TIMESTAMPTZ '2026-09-11 00:00:00+00' AND print_ts <= TIMESTAMPTZ '2026-09-12 00:00:00+00' GROUP BY print_ts
)
SELECT print_ts, leakage_usd, sum(leakage_usd) OVER (ORDER BY print_ts) AS cum_leakage_usd,
       50000 * (epoch(print_ts) - epoch(TIMESTAMPTZ '2026-09-11 00:00:00+00')) / 60 / 1440 AS budget_to_date,
       sum(leakage_usd) OVER (ORDER BY print_ts) > 50000 * (epoch(print_ts) - epoch(TIMESTAMPTZ '2026-09-11 00:00:00+00')) / 60 / 1440 AS over_budget
FROM g
