WITH sem AS (
  SELECT *, regexp_extract(member_path, '[^/]*$') AS base_name
  FROM export_members
  WHERE starts_with(member_path, 'Takeout/Location History/Semantic Location History/')
    AND suffix(member_path, '.json')
)
SELECT subject_id, base_name, count(*) AS n_copies, count(DISTINCT coalesce(content, chr(0) || 'null')) AS n_versions
FROM sem GROUP BY ALL HAVING count(*) >= 2 AND count(DISTINCT coalesce(content, chr(0) || 'null')) >= 2
