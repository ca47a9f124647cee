-- UPB-weighted slippage components by sale month and channel.
-- uses: _gos_lock
WITH c AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month, channel, CAST(sold_upb AS DOUBLE) AS u, comp, v
  FROM _gos_lock, LATERAL (VALUES ('price_vs_lock', net_sale_pts - p_lock), ('carry', -carry_pts), ('nim', nim_pts),
      ('pairoff', pairoff_pts), ('lo_comp_variance', plc - lo), ('orig_cost_variance', poc - oc),
      ('total', (net_sale_pts - p_lock) - carry_pts + nim_pts + pairoff_pts + (plc - lo) + (poc - oc))) t(comp, v)
)
SELECT sale_month, channel, comp AS component, sum(u * v) / sum(u) AS value_pts, sum(u) AS sold_upb FROM c GROUP BY ALL
