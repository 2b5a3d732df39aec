SELECT 'activity_segments' AS table_name, subject_id, count(*) AS n_rows,
       count(*) FILTER (WHERE start_timestamp IS NULL) AS n_missing_start,
       count(*) FILTER (WHERE start_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END) IS NULL) AS n_bad_start,
       count(*) FILTER (WHERE end_timestamp IS NULL) AS n_missing_end,
       count(*) FILTER (WHERE end_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END) IS NULL) AS n_bad_end
FROM activity_segments GROUP BY ALL
UNION ALL
SELECT 'place_visits' AS table_name, subject_id, count(*) AS n_rows,
       count(*) FILTER (WHERE start_timestamp IS NULL) AS n_missing_start,
       count(*) FILTER (WHERE start_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(start_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(start_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END) IS NULL) AS n_bad_start,
       count(*) FILTER (WHERE end_timestamp IS NULL) AS n_missing_end,
       count(*) FILTER (WHERE end_timestamp IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?$') THEN timezone('UTC', TRY_CAST(regexp_replace(end_timestamp, 'Z$', '') || CASE WHEN regexp_matches(regexp_replace(end_timestamp, 'Z$', ''), '[+-]\d{2}:\d{2}$') THEN '' ELSE '+00:00' END AS TIMESTAMPTZ)) END) IS NULL) AS n_bad_end
FROM place_visits GROUP BY ALL
