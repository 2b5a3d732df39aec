WITH seg AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
  FROM activity_segments
  WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL
), segf AS (
  SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS duration_minutes,
         CAST(start_ts AS DATE) AS start_date,
         CASE WHEN CAST(start_ts AS DATE) < DATE '2020-03-01' THEN 'Pre-Pandemic'
              WHEN CAST(start_ts AS DATE) >= DATE '2020-03-01' THEN 'Pandemic' END AS period,
         strftime(start_ts, '%a') AS day_of_week,
         CAST(hour(start_ts) AS INTEGER) AS hour
  FROM seg
), vis AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
  FROM place_visits
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), visf AS (
  SELECT *, (epoch_us(end_ts) - epoch_us(start_ts)) / 60000000.0 AS duration_minutes FROM vis
)
SELECT subject_id, 'trip_minutes' AS measure, CAST(count(duration_minutes) AS BIGINT) AS n_values, CAST(min(duration_minutes) AS DOUBLE) AS min,
       quantile_cont(duration_minutes, 0.25) AS q1, quantile_cont(duration_minutes, 0.5) AS median, avg(duration_minutes) AS mean,
       quantile_cont(duration_minutes, 0.75) AS q3, CAST(max(duration_minutes) AS DOUBLE) AS max,
       CAST(count(*) FILTER (WHERE duration_minutes IS NULL) AS BIGINT) AS n_null
FROM segf GROUP BY subject_id
UNION ALL
SELECT subject_id, 'trip_meters' AS measure, CAST(count(distance_meters) AS BIGINT) AS n_values, CAST(min(distance_meters) AS DOUBLE) AS min,
       quantile_cont(distance_meters, 0.25) AS q1, quantile_cont(distance_meters, 0.5) AS median, avg(distance_meters) AS mean,
       quantile_cont(distance_meters, 0.75) AS q3, CAST(max(distance_meters) AS DOUBLE) AS max,
       CAST(count(*) FILTER (WHERE distance_meters IS NULL) AS BIGINT) AS n_null
FROM segf GROUP BY subject_id
UNION ALL
SELECT subject_id, 'visit_minutes' AS measure, CAST(count(duration_minutes) AS BIGINT) AS n_values, CAST(min(duration_minutes) AS DOUBLE) AS min,
       quantile_cont(duration_minutes, 0.25) AS q1, quantile_cont(duration_minutes, 0.5) AS median, avg(duration_minutes) AS mean,
       quantile_cont(duration_minutes, 0.75) AS q3, CAST(max(duration_minutes) AS DOUBLE) AS max,
       CAST(count(*) FILTER (WHERE duration_minutes IS NULL) AS BIGINT) AS n_null
FROM visf GROUP BY subject_id
