-- Whole-lot proposals per coupon for 2026-09-10 (lot 1,000,000, ticket cap 25,000,000).
-- uses: position_by_coupon
WITH g AS (
  SELECT coupon_bucket, ptwlv_usd + hfs_upb_usd - hedge_short_usd AS gap_usd,
         round((ptwlv_usd + hfs_upb_usd - hedge_short_usd) / 1000000.0) AS lots
  FROM position_by_coupon WHERE as_of_date = DATE '2026-09-10'
)
SELECT coupon_bucket, gap_usd, CASE WHEN lots > 0 THEN 'SELL' ELSE 'PAIR_OFF' END AS action,
       least(abs(lots) * 1000000.0, 25000000.0) AS size_usd, FALSE AS auto_execute
FROM g WHERE lots <> 0
