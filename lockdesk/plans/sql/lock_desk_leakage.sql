-- Extension giveaway and renegotiation cost by event month and channel.
-- uses: _events_enriched
SELECT CAST(date_trunc('month', CAST(event_ts AS DATE)) AS DATE) AS event_month, channel,
       count(*) FILTER (WHERE event_type = 'extend') AS n_extensions,
       coalesce(sum(CASE WHEN event_type = 'extend' THEN coalesce(CAST(fee_policy_usd AS DOUBLE), 0) - coalesce(CAST(fee_charged_usd AS DOUBLE), 0) END), 0) AS extension_giveaway_usd,
       count(*) FILTER (WHERE event_type = 'renegotiate') AS n_renegotiations,
       coalesce(sum(CASE WHEN event_type = 'renegotiate' THEN renego_cost_usd END), 0) AS renego_cost_usd,
       coalesce(sum(CASE WHEN event_type = 'extend' THEN coalesce(CAST(fee_policy_usd AS DOUBLE), 0) - coalesce(CAST(fee_charged_usd AS DOUBLE), 0) END), 0)
         - coalesce(sum(CASE WHEN event_type = 'renegotiate' THEN renego_cost_usd END), 0) AS total_leakage_usd
FROM _events_enriched WHERE event_type IN ('extend', 'renegotiate') GROUP BY ALL
