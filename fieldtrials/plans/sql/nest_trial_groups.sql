-- Each (test, loc, trait) group's planned observations packed into one row.
-- Uses: planned_observations
SELECT test, loc, trait, count(*) AS n,
       list({'genotype': genotype, 'rep': rep, 'plot': plot, 'value': value}
            ORDER BY genotype ASC NULLS FIRST, rep ASC NULLS FIRST, plot ASC NULLS FIRST, value ASC NULLS FIRST) AS obs
FROM planned_observations GROUP BY test, loc, trait
