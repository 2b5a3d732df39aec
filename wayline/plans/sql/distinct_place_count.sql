WITH vis AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
  FROM place_visits
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), visf AS (
  SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS duration_minutes FROM vis
)
SELECT subject_id, CAST(count(DISTINCT coalesce(place_name, chr(0) || 'null')) AS BIGINT) AS n_places FROM visf GROUP BY ALL
