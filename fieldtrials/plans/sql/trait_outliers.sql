-- Values over 3.5 scaled median deviations from their group's median.
-- Uses: planned_observations
WITH v AS (
    SELECT test, year, loc, genotype, code, rep, plot, trait, value,
           median(value) OVER (PARTITION BY test, loc, trait) AS median
    FROM planned_observations WHERE value IS NOT NULL
), m AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY test, loc, trait) AS mad FROM v
)
SELECT *, CASE WHEN 0.6745 * abs(value / 10 - median) <= 3.5 * mad THEN value / 10
               WHEN 0.6745 * abs(value * 10 - median) <= 3.5 * mad THEN value * 10 END AS likely_value
FROM m WHERE mad >= 1e-9 AND NOT 0.6745 * abs(value - median) <= 3.5 * mad
