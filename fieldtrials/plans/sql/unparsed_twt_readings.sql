-- Readable readings with a short ID or an unusable rep.
WITH r AS (
    SELECT sample_id, source_file, date_time, string_split(sample_id, '_') AS p
    FROM twt_readings
    WHERE lower(source_file) LIKE '%.csv' OR lower(source_file) LIKE '%.xlsx'
), k AS (
    SELECT sample_id, source_file, date_time, CAST(len(p) AS BIGINT) AS n_pieces,
           CASE WHEN len(p) < 6 THEN 'short_id'
                WHEN TRY_CAST(trim(p[6]) AS BIGINT) IS NULL OR TRY_CAST(trim(p[6]) AS BIGINT) >= 5 THEN 'bad_rep'
           END AS reason
    FROM r
)
SELECT * FROM k WHERE reason IS NOT NULL
