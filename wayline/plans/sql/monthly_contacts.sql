WITH vis AS (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS start_ts, CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END AS end_ts
  FROM place_visits
  WHERE place_id IS NOT NULL
), stays AS (
  SELECT subject_id, place_id, start_ts, end_ts,
         unnest(generate_series(date_trunc('month', start_ts),
                                date_trunc('month', end_ts - INTERVAL 1 microsecond), INTERVAL 1 month)) AS month
  FROM vis WHERE end_ts > start_ts
), people AS (
  SELECT month, count(DISTINCT subject_id) AS n_people FROM stays GROUP BY month
), pairs AS (
  SELECT DISTINCT a.month, a.subject_id AS one, b.subject_id AS other
  FROM stays a JOIN stays b ON a.month = b.month AND a.place_id = b.place_id AND a.subject_id <> b.subject_id
   AND greatest(a.start_ts, b.start_ts, a.month) < least(a.end_ts, b.end_ts, a.month + INTERVAL 1 month)
), social AS (
  SELECT month, count(DISTINCT one) AS n_social, count(*) AS n FROM pairs GROUP BY month
)
SELECT CAST(month AS DATE) AS month, n_people, coalesce(n, 0) // 2 AS n_pairs,
       n_people - coalesce(n_social, 0) AS n_alone, coalesce(n, 0) / n_people AS mean_contacts
FROM people LEFT JOIN social USING (month)
