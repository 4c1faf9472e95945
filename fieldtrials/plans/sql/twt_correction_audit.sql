-- Each distinct correction: its reading, its plot, and what else that plot would get.
-- Uses: unmatched_twt_readings, clean_test_weight, clean_field_books
WITH n AS (
    SELECT NULLIF(NULLIF(trim(COLUMNS(*), E' \t\n\r\x0B\f'), ''), 'NA') FROM twt_corrections
), c AS (
    SELECT test, loc, TRY_CAST(year AS BIGINT) AS year, TRY_CAST(rep AS BIGINT) AS rep, genotype, correct_genotype_name,
           TRY_CAST(twt_moisture AS DOUBLE) AS twt_moisture, TRY_CAST(twt_weight AS DOUBLE) AS twt_weight,
           TRY_CAST(twt_temperature AS DOUBLE) AS twt_temperature,
           TRY_CAST(regexp_replace(twt_date_time, 'Z$', '') AS TIMESTAMP) AS twt_date_time, count(*) AS n_copies
    FROM n GROUP BY ALL
)
SELECT c.*,
       EXISTS (SELECT 1 FROM unmatched_twt_readings u
               WHERE trim(u.test, E' \t\n\r\x0B\f') IS NOT DISTINCT FROM c.test AND trim(u.genotype, E' \t\n\r\x0B\f') IS NOT DISTINCT FROM c.genotype
                 AND trim(u.loc, E' \t\n\r\x0B\f') IS NOT DISTINCT FROM c.loc AND u.rep IS NOT DISTINCT FROM c.rep) AS reading_found,
       EXISTS (SELECT 1 FROM clean_field_books p
               WHERE p.test IS NOT DISTINCT FROM c.test AND upper(p.loc) IS NOT DISTINCT FROM c.loc AND p.rep IS NOT DISTINCT FROM c.rep
                 AND p.year IS NOT DISTINCT FROM c.year AND p.genotype IS NOT DISTINCT FROM c.correct_genotype_name) AS plot_found,
       (SELECT count(*) FROM clean_test_weight r
        WHERE r.test IS NOT DISTINCT FROM c.test AND r.loc IS NOT DISTINCT FROM c.loc AND r.rep IS NOT DISTINCT FROM c.rep
          AND r.year IS NOT DISTINCT FROM c.year AND r.genotype IS NOT DISTINCT FROM c.correct_genotype_name) AS n_readings,
       count(*) OVER (PARTITION BY test, loc, rep, year, correct_genotype_name) - 1 AS n_rivals
FROM c
