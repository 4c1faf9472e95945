-- Share of planned observations missing per trial, site and trait.
-- Uses: planned_observations
SELECT test, loc, trait, count(*) AS n_obs, count(*) FILTER (WHERE value IS NULL) AS n_missing,
       (count(*) FILTER (WHERE value IS NULL)) / count(*) AS na_rate
FROM planned_observations GROUP BY test, loc, trait
