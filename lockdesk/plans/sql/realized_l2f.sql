-- Labelled vintages from 2025-09-01.
-- uses: vintage_l2f
SELECT lock_month, channel,
       CASE channel WHEN 'direct' THEN 'retail' WHEN 'retail' THEN 'retail' WHEN 'wholesale' THEN 'third_party'
                    WHEN 'correspondent' THEN 'third_party' WHEN 'jv' THEN 'partner' END AS channel_group,
       product, purpose, CASE purpose WHEN 'purchase' THEN 'purchase' WHEN 'rate_term_refi' THEN 'refi' WHEN 'cashout' THEN 'refi' END AS purpose_group,
       n_locks, n_funded, pt_count, pt_vol, fallout_rate
FROM vintage_l2f WHERE lock_month >= DATE '2025-09-01'
