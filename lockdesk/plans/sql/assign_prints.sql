-- Each distinct event with its 15-minute print and late-arrival flag.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM lock_events),
c AS (
  SELECT event_id, lock_id, lower(trim(event_type)) AS event_type, event_ts, ingested_ts,
         to_timestamp(ceil(epoch(greatest(event_ts, ingested_ts)) / 900) * 900) AS print_ts,
         to_timestamp(ceil(epoch(event_ts) / 900) * 900) AS made_ts
  FROM e
)
SELECT event_id, lock_id, event_type, event_ts, ingested_ts, print_ts, print_ts > made_ts AS late_arrival_ind FROM c
