-- State of every lock at the end of 2026-09-11: latest status row, header fallbacks, flags.
WITH h AS (
  SELECT DISTINCT lock_id, status_ts, lower(trim(status)) AS status, upb, net_price_current, days_to_expire,
         borrower_buy_price, lock_net_price
  FROM lock_status_history
  WHERE status_ts < TIMESTAMPTZ '2026-09-12 00:00:00+00'
), r AS (
  SELECT *, row_number() OVER (
           PARTITION BY lock_id
           ORDER BY status_ts DESC,
                    coalesce(list_position(['locked','approved','ctc','scheduled','funded','fallen_out','expired','sold'], status), 0) DESC,
                    net_price_current DESC NULLS LAST, upb DESC NULLS LAST,
                    status DESC, days_to_expire DESC NULLS LAST, borrower_buy_price DESC NULLS LAST,
                    lock_net_price DESC NULLS LAST) AS rn
  FROM h
), s AS (
  SELECT DATE '2026-09-11' AS as_of_date, l.lock_id,
         coalesce(r.status, lower(trim(l.status))) AS status, r.status_ts,
         coalesce(r.upb, l.original_upb) AS upb, r.net_price_current,
         coalesce(r.lock_net_price, l.lock_net_price) AS lock_net_price,
         coalesce(r.borrower_buy_price, l.borrower_buy_price) AS borrower_buy_price,
         r.days_to_expire, lower(trim(l.channel)) AS channel, lower(trim(l.purpose)) AS purpose,
         trim(l.product) AS product, trim(l.coupon_bucket) AS coupon_bucket
  FROM rate_locks l LEFT JOIN r ON r.lock_id = l.lock_id AND r.rn = 1
  WHERE l.lock_ts < TIMESTAMPTZ '2026-09-12 00:00:00+00'
)
SELECT *, status IN ('fallen_out', 'expired', 'sold') AS is_terminal, status = 'funded' AS is_funded,
       status IN ('fallen_out', 'expired') AS is_fallout
FROM s
