-- Ten-year yield, SOFR, 30-year mortgage rate and the spread per calendar day.
-- uses: macro_daily
SELECT calendar_date, max(CASE WHEN series_id = 'DGS10' THEN value END) AS dgs10,
       max(CASE WHEN series_id = 'SOFR' THEN value END) AS sofr, max(CASE WHEN series_id = 'MORTGAGE30US' THEN value END) AS pmms_30,
       max(CASE WHEN series_id = 'MORTGAGE30US' THEN value END) - max(CASE WHEN series_id = 'DGS10' THEN value END) AS pmms30_minus_dgs10
FROM macro_daily GROUP BY calendar_date
