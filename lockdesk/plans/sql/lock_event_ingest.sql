-- Valid distinct events with event date, late flag and enrichment.
-- uses: _events_enriched
SELECT event_id, CAST(event_ts AS DATE) AS event_date, lock_id, event_type, ingested_ts,
       to_timestamp(ceil(epoch(greatest(event_ts, ingested_ts)) / 900) * 900) > to_timestamp(ceil(epoch(event_ts) / 900) * 900) AS late_ind,
       tba_price_at_event, price_move_at_event, margin_give_pts, renego_cost_usd
FROM _events_enriched
WHERE event_id IS NOT NULL AND lock_id IS NOT NULL AND event_ts IS NOT NULL
  AND event_type IN ('lock', 'relock', 'status', 'renegotiate', 'extend', 'fund', 'fallout', 'sale')
