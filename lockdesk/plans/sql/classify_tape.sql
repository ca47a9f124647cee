-- The lock tape split into classes, open rows scored at a zero move on the 2026-09-11 grid.
-- uses: pt_grid
WITH t AS (
  SELECT lock_id, lock_ts, original_upb, lower(trim(status)) AS status, lower(trim(channel)) AS channel,
         lower(trim(purpose)) AS purpose, trim(product) AS product FROM rate_locks
), c AS (
  SELECT *, CASE WHEN lock_ts IS NULL THEN 'never_locked' WHEN status IN ('locked','approved','ctc','scheduled') THEN 'open'
                 WHEN status = 'funded' THEN 'hfs' WHEN status = 'sold' THEN 'sold'
                 WHEN status IN ('fallen_out','expired','withdrawn','denied') THEN 'out' ELSE 'unknown' END AS tape_class FROM t
), s AS (
  SELECT c.*, lf.pt_forecast AS leaf_pt, pa.pt_forecast AS par_pt FROM c
  LEFT JOIN pt_grid lf ON lf.rate_itm_bucket = 'atm' AND lf.status = c.status AND lf.channel = c.channel AND lf.purpose = c.purpose AND lf.product = c.product
  LEFT JOIN pt_grid pa ON pa.rate_itm_bucket IS NULL AND pa.status = c.status AND pa.channel = c.channel AND pa.purpose = c.purpose AND pa.product = c.product
), p AS (
  SELECT lock_id, tape_class, original_upb,
         CASE tape_class WHEN 'open' THEN least(0.99, greatest(0.05, CAST(coalesce(leaf_pt, par_pt, 0.75) AS DOUBLE))) WHEN 'hfs' THEN 1.0
              WHEN 'out' THEN 0.0 END AS pt,
         CASE WHEN tape_class <> 'open' THEN tape_class WHEN leaf_pt IS NOT NULL THEN 'leaf' WHEN par_pt IS NOT NULL THEN 'parent' ELSE 'default' END AS pt_source
  FROM s
)
SELECT lock_id, tape_class, pt, pt_source, CAST(original_upb AS DOUBLE) * pt AS weighted_upb FROM p
