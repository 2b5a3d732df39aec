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
), segrows AS (
  SELECT
    json_extract_string(e, '$.activitySegment.duration.startTimestamp') AS start_timestamp,
    json_extract_string(e, '$.activitySegment.duration.endTimestamp') AS end_timestamp,
    CAST(json_extract(e, '$.activitySegment.startLocation.latitudeE7') AS BIGINT) / 1e7 AS start_latitude,
    CAST(json_extract(e, '$.activitySegment.startLocation.longitudeE7') AS BIGINT) / 1e7 AS start_longitude,
    CAST(json_extract(e, '$.activitySegment.endLocation.latitudeE7') AS BIGINT) / 1e7 AS end_latitude,
    CAST(json_extract(e, '$.activitySegment.endLocation.longitudeE7') AS BIGINT) / 1e7 AS end_longitude,
    CAST(json_extract(e, '$.activitySegment.distance') AS DOUBLE) AS distance_meters,
    upper(coalesce(json_extract_string(e, '$.activitySegment.confidence'), 'UNKNOWN')) AS confidence,
    json_extract_string(e, '$.activitySegment.waypointPath.travelMode') AS travel_mode,
    subject_id, archive_path || '!' || member_path AS source_file, entry_pos, archive_path, member_path
  FROM kinded
  WHERE kind = 'segment'
    AND upper(coalesce(json_extract_string(e, '$.activitySegment.confidence'), 'UNKNOWN')) <> 'LOW'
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
),
ns AS (SELECT archive_path, member_path, count(*) AS n FROM segrows GROUP BY ALL),
nv AS (SELECT archive_path, member_path, count(*) AS n FROM visrows GROUP BY ALL)
SELECT d.member_id, d.subject_id, d.member_path, d.status,
       CAST(CASE WHEN d.status = 'ok' THEN json_array_length(d.content, '$.timelineObjects') ELSE 0 END AS BIGINT) AS n_entries,
       CAST(coalesce(ns.n, 0) AS BIGINT) AS n_segments, CAST(coalesce(nv.n, 0) AS BIGINT) AS n_visits
FROM docs d
LEFT JOIN ns ON ns.archive_path = d.archive_path AND ns.member_path = d.member_path
LEFT JOIN nv ON nv.archive_path = d.archive_path AND nv.member_path = d.member_path
