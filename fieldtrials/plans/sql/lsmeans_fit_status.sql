-- Every model group of the one-season report, its size and whether it can be fitted.
-- Uses: planned_observations, multi_location_trials
WITH by_loc AS (
    SELECT 'by_location' AS kind, test, loc, trait, count(value) AS n_obs,
           count(DISTINCT genotype) FILTER (WHERE value IS NOT NULL) AS n_genotypes,
           count(DISTINCT rep) FILTER (WHERE value IS NOT NULL) AS n_reps
    FROM planned_observations GROUP BY test, loc, trait
), over_all AS (
    SELECT 'overall' AS kind, test, CAST(NULL AS VARCHAR) AS loc, trait, count(value) AS n_obs,
           count(DISTINCT genotype) FILTER (WHERE value IS NOT NULL) AS n_genotypes,
           count(DISTINCT (loc, rep)) FILTER (WHERE value IS NOT NULL) AS n_reps,
           count(DISTINCT loc) FILTER (WHERE value IS NOT NULL) AS n_l,
           count(DISTINCT (loc, genotype)) FILTER (WHERE value IS NOT NULL) AS n_lg
    FROM planned_observations WHERE test IN (SELECT test FROM multi_location_trials)
    GROUP BY test, trait
)
SELECT kind, test, loc, trait, n_obs, n_genotypes, n_reps,
       CASE WHEN n_obs = 0 OR n_genotypes < 2 OR n_reps < 2 THEN 'failed' ELSE 'ok' END AS status
FROM by_loc
UNION ALL
SELECT kind, test, loc, trait, n_obs, n_genotypes, n_reps,
       CASE WHEN n_genotypes < 2 OR n_l < 2 OR n_l >= n_obs OR n_reps < 2 OR n_reps >= n_obs
                 OR n_lg < 2 OR n_lg >= n_obs THEN 'failed' ELSE 'ok' END
FROM over_all
