-- Counts in 30 equal-width bins per trial and trait, on each group's own scale.
-- Uses: planned_observations
WITH v AS (
    SELECT test, trait, value,
           min(value) OVER (PARTITION BY test, trait) AS lo,
           max(value) OVER (PARTITION BY test, trait) AS hi
    FROM planned_observations WHERE value IS NOT NULL
), b AS (
    SELECT test, trait, lo, hi,
           CASE WHEN hi > lo THEN least(30, CAST(floor(30.0 * (value - lo) / (hi - lo)) AS BIGINT) + 1) END AS bin
    FROM v
)
SELECT test, trait, bin,
       CASE WHEN bin IS NOT NULL THEN lo + (bin - 1) * ((hi - lo) / 30.0) END AS bin_lo,
       CASE WHEN bin IS NOT NULL THEN lo + bin * ((hi - lo) / 30.0) END AS bin_hi,
       count(*) AS n
FROM b GROUP BY test, trait, bin, lo, hi
