-- Closest plot names, at most two typing errors away, of uncorrected readings without a plot.
-- Uses: unmatched_twt_readings, clean_field_books
WITH r AS (
    SELECT row_number() OVER () AS n, u.* FROM unmatched_twt_readings u
    WHERE NOT EXISTS (SELECT 1 FROM twt_corrections c
                      WHERE trim(c.test, E' \t\n\r\x0B\f') = trim(u.test, E' \t\n\r\x0B\f')
                        AND trim(c.genotype, E' \t\n\r\x0B\f') = trim(u.genotype, E' \t\n\r\x0B\f')
                        AND trim(c.loc, E' \t\n\r\x0B\f') = trim(u.loc, E' \t\n\r\x0B\f')
                        AND TRY_CAST(trim(c.rep, E' \t\n\r\x0B\f') AS BIGINT) = u.rep)
), pairs AS (
    SELECT DISTINCT r.n, p.genotype AS candidate,
           levenshtein(upper(trim(r.genotype, E' \t\n\r\x0B\f')), upper(trim(p.genotype, E' \t\n\r\x0B\f'))) AS distance
    FROM r JOIN clean_field_books p ON p.test = r.test AND upper(p.loc) = r.loc AND p.rep = r.rep
), best AS (
    SELECT *, count(*) OVER (PARTITION BY n) AS found FROM pairs
    WHERE distance <= 2 AND distance = (SELECT min(distance) FROM pairs q WHERE q.n = pairs.n)
)
SELECT r.test, r.genotype, r.loc, r.year, r.rep, r.twt_moisture, r.twt_weight, r.twt_temperature, r.twt_date_time,
       b.candidate AS correct_genotype_name, b.distance, coalesce(b.found, 0) AS n_suggestions
FROM r LEFT JOIN best b ON b.n = r.n
