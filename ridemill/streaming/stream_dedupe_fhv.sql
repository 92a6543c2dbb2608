SELECT DISTINCT * EXCLUDE (service, source_file, is_trip) FROM fhv_records
