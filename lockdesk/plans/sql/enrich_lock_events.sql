-- Distinct lock events with the TBA price at the event, the move since lock and the margin give.
-- uses: _events_enriched
SELECT event_id, lock_id, event_type, event_ts, status_before, status_after, tba_price_at_event, price_move_at_event,
       margin_give_pts, renego_cost_usd FROM _events_enriched
