WITH sem AS (
  SELECT *, regexp_extract(member_path, '[^/]*$') AS base_name
  FROM export_members
  WHERE starts_with(member_path, 'Takeout/Location History/Semantic Location History/')
    AND suffix(member_path, '.json')
)
SELECT member_id, subject_id, archive_path, member_path, base_name FROM sem
