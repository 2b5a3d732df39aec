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
)
SELECT subject_id, period, day_of_week, hour, count(*) AS activity_count FROM segf GROUP BY ALL
