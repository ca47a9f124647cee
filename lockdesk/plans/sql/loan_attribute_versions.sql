-- Type-2 versions of each loan's FICO and LTV from its eligibility captures.
WITH e AS (
  SELECT DISTINCT ON (lower(trim(event_type)), lock_id) loan_id, lower(trim(event_type)) AS et, lock_id, as_of_ts, as_of_date, fico, ltv
  FROM loan_eligibility
), c AS (
  SELECT *, lag(fico) OVER w AS pf, lag(ltv) OVER w AS pl, row_number() OVER w AS rn
  FROM e WINDOW w AS (PARTITION BY loan_id ORDER BY as_of_ts, list_position(['lock','fund','sale'], et), lock_id)
), v AS (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY as_of_ts, list_position(['lock','fund','sale'], et), lock_id) AS vn
  FROM c WHERE rn = 1 OR fico IS DISTINCT FROM pf OR ltv IS DISTINCT FROM pl
)
SELECT loan_id, CAST(vn AS INTEGER) AS version_no, fico, ltv, as_of_date AS effective_from,
       lead(as_of_date) OVER w AS effective_to, lead(vn) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY loan_id ORDER BY vn)
