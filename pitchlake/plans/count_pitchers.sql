SELECT count(DISTINCT pitcher) AS pitchers FROM raw_pitches
