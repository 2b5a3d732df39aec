WITH sem AS (
  SELECT *, regexp_extract(member_path, '[^/]*$') AS base_name
  FROM export_members
  WHERE starts_with(member_path, 'Takeout/Location History/Semantic Location History/')
    AND suffix(member_path, '.json')
), docs AS (
  SELECT *,
    CASE WHEN content IS NULL OR starts_with(content, chr(65279)) OR NOT json_valid(content) THEN 'corrupt'
         WHEN json_type(content) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(content, '$.timelineObjects') IS NULL OR json_type(content, '$.timelineObjects') = 'NULL' THEN 'missing_key'
         WHEN json_type(content, '$.timelineObjects') <> 'ARRAY' THEN 'corrupt'
         ELSE 'ok' END AS status
  FROM sem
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
)
SELECT subject_id,
  count(*) FILTER (WHERE kind = 'segment') AS n_segment_entries,
  count(*) FILTER (WHERE kind = 'segment' AND upper(coalesce(json_extract_string(e, '$.activitySegment.confidence'), 'UNKNOWN')) <> 'LOW') AS n_segments_kept,
  count(*) FILTER (WHERE kind = 'visit') AS n_visit_entries,
  count(*) FILTER (WHERE kind = 'visit' AND coalesce(CAST(json_extract(e, '$.placeVisit.visitConfidence') AS DOUBLE), 0) >= 50) AS n_visits_kept
FROM kinded WHERE kind IN ('segment', 'visit') GROUP BY subject_id
