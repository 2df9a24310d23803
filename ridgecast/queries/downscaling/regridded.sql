-- uses: blended_readings
-- The blended variables side by side.
SELECT * FROM (SELECT * EXCLUDE (corners) FROM blended_readings)
PIVOT (max(reading) FOR var_name IN ('t2', 'u10', 'v10', 'apcp', 'msl', 'q', 't', 'u', 'v', 'w', 'z'))
