-- Plain genotype means per trial, site and trait.
-- Uses: planned_observations
SELECT test, loc, trait, genotype, count(value) AS n_values, avg(value) AS mean
FROM planned_observations GROUP BY test, loc, trait, genotype
