-- One TBA mark per coupon and time it becomes known (end-of-day marks known at 20:00 UTC; on a tie the end-of-day mark).
SELECT trim(coupon_bucket) AS coupon_bucket, coalesce(print_ts, CAST(as_of_date AS TIMESTAMPTZ) + INTERVAL 20 HOUR) AS mark_time,
       tba_price_pts, tba_eff_duration
FROM tba_marks
QUALIFY row_number() OVER (PARTITION BY trim(coupon_bucket), coalesce(print_ts, CAST(as_of_date AS TIMESTAMPTZ) + INTERVAL 20 HOUR)
                           ORDER BY print_ts IS NULL DESC, tba_price_pts DESC, tba_eff_duration DESC NULLS LAST) = 1
