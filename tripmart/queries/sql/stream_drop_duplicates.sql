SELECT DISTINCT * EXCLUDE (source_file, loaded_at) FROM raw_trips
