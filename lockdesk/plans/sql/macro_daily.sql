-- Macro series filled to calendar days by linear interpolation between observed prints.
WITH k AS (
  SELECT trim(series_id) AS series_id, obs_date, value, is_missing FROM macro_observations
  QUALIFY row_number() OVER (PARTITION BY trim(series_id), obs_date ORDER BY pulled_ts DESC, value DESC NULLS LAST, is_missing DESC) = 1
), a AS (
  SELECT series_id, obs_date, value, lead(obs_date) OVER w AS next_date, lead(value) OVER w AS next_value
  FROM k WHERE NOT is_missing AND value IS NOT NULL WINDOW w AS (PARTITION BY series_id ORDER BY obs_date)
)
SELECT series_id, obs_date AS calendar_date, value, TRUE AS is_observed, FALSE AS is_interpolated,
       obs_date AS prev_obs_date, obs_date AS next_obs_date FROM a
UNION ALL
SELECT series_id, CAST(x AS DATE), value + (next_value - value) * date_diff('day', obs_date, CAST(x AS DATE)) / date_diff('day', obs_date, next_date),
       FALSE, TRUE, obs_date, next_date
FROM a, unnest(generate_series(CAST(obs_date + 1 AS TIMESTAMP), CAST(next_date - 1 AS TIMESTAMP), INTERVAL 1 DAY)) t(x)
WHERE next_date IS NOT NULL AND date_diff('day', obs_date, next_date) > 1
