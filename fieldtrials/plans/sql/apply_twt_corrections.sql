-- Matched readings plus every hand-corrected reading under its corrected name.
-- Uses: matched_twt_readings
SELECT test, genotype, loc, year, rep, twt_moisture, twt_weight, twt_temperature, twt_date_time
FROM matched_twt_readings
UNION ALL
SELECT NULLIF(NULLIF(trim(test, E' \t\n\r\x0B\f'), ''), 'NA'),
       NULLIF(NULLIF(trim(correct_genotype_name, E' \t\n\r\x0B\f'), ''), 'NA'),
       NULLIF(NULLIF(trim(loc, E' \t\n\r\x0B\f'), ''), 'NA'),
       TRY_CAST(NULLIF(NULLIF(trim(year, E' \t\n\r\x0B\f'), ''), 'NA') AS BIGINT),
       TRY_CAST(NULLIF(NULLIF(trim(rep, E' \t\n\r\x0B\f'), ''), 'NA') AS BIGINT),
       TRY_CAST(NULLIF(NULLIF(trim(twt_moisture, E' \t\n\r\x0B\f'), ''), 'NA') AS DOUBLE),
       TRY_CAST(NULLIF(NULLIF(trim(twt_weight, E' \t\n\r\x0B\f'), ''), 'NA') AS DOUBLE),
       TRY_CAST(NULLIF(NULLIF(trim(twt_temperature, E' \t\n\r\x0B\f'), ''), 'NA') AS DOUBLE),
       TRY_CAST(regexp_replace(NULLIF(NULLIF(trim(twt_date_time, E' \t\n\r\x0B\f'), ''), 'NA'), 'Z$', '') AS TIMESTAMP)
FROM twt_corrections
