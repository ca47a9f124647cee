-- Lock risk rows on each day 2026-09-06..2026-09-11, all scored with the grid fitted at 2026-09-11.
-- uses: _lock_book
SELECT as_of_date, lock_id, status, channel, purpose, product, coupon_bucket, itm_bucket, upb, pt, pt_source, pt_n,
       price_move_pts, pt_weighted_upb, expected_lock_margin_usd, pipeline_mtm_usd, pipeline_dv01_usd, econ_usd, tba_price_pts
FROM _lock_book
