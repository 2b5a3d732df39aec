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
)
SELECT subject_id, base_name, member_id, archive_path, member_path, n_copies FROM staged
