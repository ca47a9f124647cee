-- Spine snapshots labelled with note structure, property type and occupancy captured at lock.
-- uses: lock_snapshots, lock_eligibility
SELECT s.as_of_date, s.lock_id, s.status, s.upb, s.pt, s.econ_usd, e.note_structure, e.note_family, e.property_type, e.occupancy
FROM lock_snapshots s LEFT JOIN lock_eligibility e USING (lock_id)
