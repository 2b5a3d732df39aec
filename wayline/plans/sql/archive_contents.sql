WITH m AS (
  SELECT *, starts_with(member_path, 'Takeout/Location History/Semantic Location History/')
            AND suffix(member_path, '.json') AS semantic
  FROM export_members
)
SELECT archive_path, min(subject_id) AS subject_id, count(*) AS n_members,
       count(*) FILTER (WHERE semantic) AS n_semantic,
       count(*) FILTER (WHERE NOT semantic AND content IS NULL) AS n_directories,
       count(*) FILTER (WHERE NOT semantic AND content IS NOT NULL) AS n_other,
       min(landed_at) AS first_landed_at
FROM m GROUP BY archive_path
