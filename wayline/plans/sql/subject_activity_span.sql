WITH seg AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
  FROM activity_segments
  WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL
), vis AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
  FROM place_visits
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), days AS (
  SELECT DISTINCT subject_id, 'trip' AS kind, CAST(start_ts AS DATE) AS start_date FROM seg
  UNION
  SELECT DISTINCT subject_id, 'visit' AS kind, CAST(start_ts AS DATE) AS start_date FROM vis
)
SELECT subject_id,
       min(start_date) FILTER (WHERE kind = 'trip') AS first_trip_date,
       max(start_date) FILTER (WHERE kind = 'trip') AS last_trip_date,
       count(start_date) FILTER (WHERE kind = 'trip') AS n_trip_days,
       min(start_date) FILTER (WHERE kind = 'visit') AS first_visit_date,
       max(start_date) FILTER (WHERE kind = 'visit') AS last_visit_date,
       count(start_date) FILTER (WHERE kind = 'visit') AS n_visit_days,
       count(DISTINCT date_trunc('month', start_date)) AS n_active_months
FROM days GROUP BY subject_id
