-- The six '_'-separated fields of test-weight IDs, as text.
WITH p AS (SELECT sample_id, source_file, date_time, string_split(sample_id, '_') AS s FROM twt_readings)
SELECT sample_id, source_file, date_time,
       s[1] AS plot, s[2] AS genotype, s[3] AS test, s[4] AS loc, s[5] AS year, s[6] AS rep
FROM p
