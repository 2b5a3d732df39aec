WITH s AS (
  SELECT subject_id, count(*) AS n_segments,
         count(*) FILTER (WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL) AS n_located_segments
  FROM activity_segments GROUP BY ALL
), v AS (
  SELECT subject_id, count(*) AS n_visits,
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS n_located_visits
  FROM place_visits GROUP BY ALL
)
SELECT coalesce(s.subject_id, v.subject_id) AS subject_id,
       coalesce(n_segments, 0) AS n_segments, coalesce(n_located_segments, 0) AS n_located_segments,
       coalesce(n_visits, 0) AS n_visits, coalesce(n_located_visits, 0) AS n_located_visits
FROM s FULL OUTER JOIN v ON s.subject_id = v.subject_id
