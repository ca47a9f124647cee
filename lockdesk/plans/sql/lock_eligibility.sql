-- Lock-time credit and collateral rows with labels.
SELECT DISTINCT ON (lock_id) lock_id, loan_id, as_of_date, trim(note_structure) AS note_structure,
       CASE WHEN trim(note_structure) LIKE '%\_IO%' ESCAPE '\' THEN 'interest_only' WHEN trim(note_structure) LIKE '%\_BD%' ESCAPE '\' THEN 'buydown'
            WHEN trim(note_structure) LIKE 'ARM\_%' ESCAPE '\' THEN 'arm' ELSE 'fixed' END AS note_family,
       lower(trim(property_type)) AS property_type, lower(trim(property_type)) = '2_4_unit' AS is_multi_unit,
       lower(trim(occupancy)) AS occupancy, lower(trim(occupancy)) = 'primary' AS is_owner_occupied, fico, ltv, llpa_pts
FROM loan_eligibility WHERE lower(trim(event_type)) = 'lock'
