WITH sem AS (
  SELECT *, regexp_extract(member_path, '[^/]*$') AS base_name
  FROM export_members
  WHERE starts_with(member_path, 'Takeout/Location History/Semantic Location History/')
    AND suffix(member_path, '.json')
), staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, base_name
                                 ORDER BY landed_at DESC, archive_path DESC, member_path DESC) AS rn,
              count(*) OVER (PARTITION BY subject_id, base_name) AS n_copies
    FROM sem) WHERE rn = 1
), docs AS (
  SELECT *,
    CASE WHEN content IS NULL OR starts_with(content, chr(65279)) OR NOT json_valid(content) THEN 'corrupt'
         WHEN json_type(content) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(content, '$.timelineObjects') IS NULL OR json_type(content, '$.timelineObjects') = 'NULL' THEN 'missing_key'
         WHEN json_type(content, '$.timelineObjects') <> 'ARRAY' THEN 'corrupt'
         ELSE 'ok' END AS status
  FROM staged
), arrs AS (
  SELECT member_id, subject_id, archive_path, member_path, base_name,
         json_extract(content, '$.timelineObjects[*]') AS arr
  FROM docs WHERE status = 'ok'
), elems AS (
  SELECT member_id, subject_id, archive_path, member_path, base_name,
         unnest(arr) AS e, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS entry_pos
  FROM arrs
), kinded AS (
  SELECT *,
    CASE WHEN coalesce(json_type(e, '$.activitySegment'), 'NULL') <> 'NULL' THEN 'segment'
         WHEN coalesce(json_type(e, '$.placeVisit'), 'NULL') <> 'NULL' THEN 'visit'
         ELSE 'other' END AS kind
  FROM elems
), pv AS (
  SELECT member_id, subject_id, base_name, entry_pos,
    CASE WHEN json_type(e, '$.placeVisit.location.name') = 'VARCHAR'
         THEN substr(json_extract_string(e, '$.placeVisit.location.name'), 1, 10) END AS place,
    json_extract_string(e, '$.placeVisit.duration.startTimestamp') AS s_raw,
    json_extract_string(e, '$.placeVisit.duration.endTimestamp') AS e_raw
  FROM elems
  WHERE coalesce(json_type(e, '$.placeVisit'), 'NULL') <> 'NULL'
), loadable AS (
  SELECT member_id, subject_id, base_name, entry_pos, place,
         CASE WHEN regexp_matches(s_raw, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$') THEN timezone('UTC', TRY_CAST(CASE WHEN length(s_raw) = 10 THEN s_raw || 'T00:00:00+00:00' WHEN suffix(s_raw, 'Z') OR regexp_matches(s_raw, '[+-]\d{2}:\d{2}$') THEN s_raw ELSE s_raw || '+00:00' END AS TIMESTAMPTZ)) END AS start_datetime, CASE WHEN regexp_matches(e_raw, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$') THEN timezone('UTC', TRY_CAST(CASE WHEN length(e_raw) = 10 THEN e_raw || 'T00:00:00+00:00' WHEN suffix(e_raw, 'Z') OR regexp_matches(e_raw, '[+-]\d{2}:\d{2}$') THEN e_raw ELSE e_raw || '+00:00' END AS TIMESTAMPTZ)) END AS end_datetime
  FROM pv
), lv AS (
  SELECT * FROM loadable WHERE start_datetime IS NOT NULL AND end_datetime IS NOT NULL
), sv AS (
  SELECT *, dayname(start_datetime) AS day_of_week, CAST(hour(start_datetime) AS INTEGER) AS hour
  FROM lv
  WHERE start_datetime BETWEEN TIMESTAMP '2019-01-01 00:00:00' AND TIMESTAMP '2019-06-30 00:00:00'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hour, place ORDER BY base_name, entry_pos) AS r,
         count(*) OVER (PARTITION BY subject_id, hour, place) AS n
  FROM sv WHERE place IS NOT NULL
)
SELECT subject_id, hour, place, n, base_name AS first_base_name, entry_pos AS first_entry_pos FROM ranked WHERE r = 1
