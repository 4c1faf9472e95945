-- Reps to analyse per trial and trait for the 2020 and 2021 seasons.
WITH t AS (
    SELECT trim(trait) AS trait, reps_to_measure, trim(test_name) AS test_name FROM protocol_traits
), tt AS (
    SELECT trait, reps_to_measure, CAST(substr(test_name, 1, 4) AS BIGINT) AS year,
           regexp_replace(regexp_replace(substr(test_name, 6), '^(.+) ([0-9]+)E-([0-9]+)$', '\1 \2 Early-\3'),
                          '^(.+) ([0-9]+)L-([0-9]+)$', '\1 \2 Late-\3') AS test
    FROM t WHERE substr(test_name, 1, 5) IN ('2020 ', '2021 ')
), tech AS (
    SELECT trim(component) AS component, trim(value) AS value, trim(test_name) AS test_name
    FROM protocol_techniques
)
SELECT test, year, x.trait, reps_to_measure FROM tt,
    (VALUES ('oil_dry_basis'), ('protein_dry_basis'), ('po')) AS x(trait)
WHERE tt.trait = 'protein/oil'
UNION ALL
SELECT regexp_replace(regexp_replace(substr(test_name, 6), '^(.+) ([0-9]+)E-([0-9]+)$', '\1 \2 Early-\3'),
                      '^(.+) ([0-9]+)L-([0-9]+)$', '\1 \2 Late-\3'),
       CAST(substr(test_name, 1, 4) AS BIGINT), 'sdwt',
       CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN CAST(value AS BIGINT) - 1 END
FROM tech WHERE component = 'reps' AND substr(test_name, 1, 5) IN ('2020 ', '2021 ')
UNION ALL
SELECT test, year, 'sq', 2 FROM tt WHERE trait = 'seed quality'
UNION ALL
SELECT test, year, 'twt_weight', reps_to_measure FROM tt WHERE trait = 'sdwt'
UNION ALL
SELECT test, year,
       CASE trait WHEN 'lodging' THEN 'lod' WHEN 'height' THEN 'ht' WHEN 'maturity' THEN 'md'
                  WHEN 'flowor color' THEN 'fc' WHEN 'pubescence' THEN 'pub' ELSE trait END,
       reps_to_measure
FROM tt WHERE trait NOT IN ('protein/oil', 'sdwt', 'seed quality')
