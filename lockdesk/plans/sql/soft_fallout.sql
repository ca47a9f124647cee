-- Concession flags per distinct event.
-- uses: _events_enriched
SELECT event_id, lock_id, event_type, margin_give_pts, event_type IN ('renegotiate', 'relock') AS soft_fallout_candidate,
       coalesce(margin_give_pts <= -0.25, FALSE) AS soft_fallout_econ_ind, soft_fallout_ind FROM _events_enriched
