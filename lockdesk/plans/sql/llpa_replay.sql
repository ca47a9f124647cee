-- Locks of the last 30 days: FICO and LTV at lock against the loan's latest capture.
-- uses: lock_eligibility
WITH cur AS (
  SELECT loan_id, fico AS fico_current, ltv AS ltv_current FROM loan_eligibility
  WHERE as_of_ts < TIMESTAMPTZ '2026-09-12 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY as_of_ts DESC, list_position(['lock','fund','sale'], lower(trim(event_type))) DESC,
                             fico DESC NULLS LAST, ltv DESC NULLS LAST) = 1
)
SELECT l.lock_id, l.loan_id, l.fico AS fico_at_lock, l.ltv AS ltv_at_lock, l.llpa_pts, c.fico_current, c.ltv_current,
       l.fico IS DISTINCT FROM c.fico_current AS fico_changed, l.ltv IS DISTINCT FROM c.ltv_current AS ltv_changed
FROM lock_eligibility l LEFT JOIN cur c USING (loan_id)
WHERE l.as_of_date > DATE '2026-08-12' AND l.as_of_date <= DATE '2026-09-11'
