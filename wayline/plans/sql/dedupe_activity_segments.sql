SELECT min(id) AS id, start_timestamp, end_timestamp, start_latitude, start_longitude, end_latitude, end_longitude, distance_meters, confidence, travel_mode, subject_id, source_file, entry_pos, count(*) AS n_copies FROM activity_segments GROUP BY ALL
