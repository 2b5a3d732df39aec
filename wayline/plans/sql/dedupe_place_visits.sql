SELECT min(id) AS id, place_name, place_id, latitude, longitude, address, start_timestamp, end_timestamp, visit_confidence, subject_id, source_file, entry_pos, count(*) AS n_copies FROM place_visits GROUP BY ALL
