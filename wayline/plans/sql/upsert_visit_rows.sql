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
), visrows AS (
  SELECT
    json_extract_string(e, '$.placeVisit.location.name') AS place_name,
    json_extract_string(e, '$.placeVisit.location.placeId') AS place_id,
    CAST(json_extract(e, '$.placeVisit.location.latitudeE7') AS BIGINT) / 1e7 AS latitude,
    CAST(json_extract(e, '$.placeVisit.location.longitudeE7') AS BIGINT) / 1e7 AS longitude,
    json_extract_string(e, '$.placeVisit.location.address') AS address,
    json_extract_string(e, '$.placeVisit.duration.startTimestamp') AS start_timestamp,
    json_extract_string(e, '$.placeVisit.duration.endTimestamp') AS end_timestamp,
    CAST(json_extract(e, '$.placeVisit.visitConfidence') AS DOUBLE) AS visit_confidence,
    subject_id, archive_path || '!' || member_path AS source_file, entry_pos, archive_path, member_path
  FROM kinded
  WHERE kind = 'visit' AND coalesce(CAST(json_extract(e, '$.placeVisit.visitConfidence') AS DOUBLE), 0) >= 50
), fresh AS (
  SELECT * FROM visrows r WHERE NOT EXISTS (SELECT 1 FROM place_visits a WHERE a.source_file = r.source_file AND a.entry_pos = r.entry_pos)
)
SELECT CAST((SELECT coalesce(max(id), 0) FROM place_visits) + row_number() OVER (ORDER BY archive_path, member_path, entry_pos) AS BIGINT) AS id, place_name, place_id, latitude, longitude, address, start_timestamp, end_timestamp, visit_confidence, subject_id, source_file, entry_pos
FROM fresh
