-- Available line per facility at 2026-09-11 16:00 against clear-to-close UPB due in four hours.
-- uses: warehouse_balances[S0=2026-09-11] AS wb
WITH h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price FROM lock_status_history WHERE status_ts <= TIMESTAMPTZ '2026-09-11 16:00:00+00'
), r AS (
  SELECT * FROM h QUALIFY row_number() OVER (PARTITION BY lock_id ORDER BY status_ts DESC,
      coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], status), 0) DESC,
      net_price_current DESC NULLS LAST, upb DESC NULLS LAST, status DESC, days_to_expire DESC NULLS LAST,
      borrower_buy_price DESC NULLS LAST, lock_net_price DESC NULLS LAST) = 1
), due AS (
  SELECT coalesce(trim(l.facility), 'unassigned') AS facility, coalesce(r.upb, l.original_upb) AS upb
  FROM rate_locks l LEFT JOIN r USING (lock_id)
  WHERE l.lock_ts <= TIMESTAMPTZ '2026-09-11 16:00:00+00' AND coalesce(r.status, lower(trim(l.status))) IN ('ctc', 'scheduled')
    AND l.scheduled_close_ts >= TIMESTAMPTZ '2026-09-11 16:00:00+00' AND l.scheduled_close_ts < TIMESTAMPTZ '2026-09-11 20:00:00+00'
), d AS (SELECT facility, count(*) AS due_n, sum(CAST(upb AS DOUBLE)) AS due_upb FROM due GROUP BY facility),
b AS (SELECT facility, CAST(available_usd AS DOUBLE) AS available_usd FROM wb WHERE as_of_date = DATE '2026-09-11')
SELECT coalesce(b.facility, d.facility) AS facility, b.available_usd, coalesce(d.due_n, 0) AS due_n, coalesce(d.due_upb, 0) AS due_upb,
       b.available_usd - coalesce(d.due_upb, 0) AS headroom_usd, b.available_usd - coalesce(d.due_upb, 0) < 0 AS short_ind
FROM b FULL OUTER JOIN d ON b.facility = d.facility
