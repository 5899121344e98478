SELECT count(*) FILTER (WHERE pitch_type_id IS NOT NULL) AS pitches FROM fact
