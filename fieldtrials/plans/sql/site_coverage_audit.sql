-- Plots at AVN that should have a test weight, with their latest reading or a gap.
-- Uses: clean_field_books, clean_test_weight
WITH reps AS (
    SELECT regexp_replace(regexp_replace(substr(trim(test_name, E' \t\n\r\x0B\f'), 6), '^(.+) ([0-9]+)E-([0-9]+)$', '\1 \2 Early-\3'),
                          '^(.+) ([0-9]+)L-([0-9]+)$', '\1 \2 Late-\3') AS test,
           max(reps_to_measure) AS reps_to_measure
    FROM protocol_traits
    WHERE trim(trait, E' \t\n\r\x0B\f') = 'sdwt' AND substr(trim(test_name, E' \t\n\r\x0B\f'), 1, 5) = '2021 '
    GROUP BY 1
), expected AS (
    SELECT p.genotype, upper(p.loc) AS loc, p.test, p.year, p.rep
    FROM clean_field_books p JOIN reps r ON p.test = r.test AND p.rep <= r.reps_to_measure
    WHERE upper(p.loc) = 'AVN' AND NOT starts_with(p.test, 'EPT Oil ')
), readings AS (
    SELECT t.* FROM clean_test_weight t JOIN reps r ON t.test = r.test AND t.rep <= r.reps_to_measure
    WHERE t.loc = 'AVN'
), latest AS (
    SELECT * FROM readings x
    WHERE twt_date_time = (SELECT max(twt_date_time) FROM readings y
                           WHERE y.test IS NOT DISTINCT FROM x.test AND y.genotype IS NOT DISTINCT FROM x.genotype
                             AND y.loc IS NOT DISTINCT FROM x.loc AND y.rep IS NOT DISTINCT FROM x.rep)
)
SELECT e.test, e.genotype, e.loc, e.year, e.rep, l.twt_moisture, l.twt_weight, l.twt_temperature, l.twt_date_time
FROM expected e LEFT JOIN latest l
  ON e.test IS NOT DISTINCT FROM l.test AND e.loc IS NOT DISTINCT FROM l.loc
 AND e.genotype IS NOT DISTINCT FROM l.genotype AND e.rep IS NOT DISTINCT FROM l.rep
 AND e.year IS NOT DISTINCT FROM l.year
