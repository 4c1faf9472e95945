-- Every planned but missing observation with its group's missing share.
-- Uses: planned_observations
SELECT loc, test, trait, na_pct, genotype, code, rep, plot, notes, note1, note2
FROM (SELECT *, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END)
                    OVER (PARTITION BY test, loc, trait) AS na_pct
      FROM planned_observations)
WHERE value IS NULL
