-- The site-year label of every two-season plot.
-- Uses: merge_seasons
SELECT test, loc, year, genotype, rep, plot,
       coalesce(loc, 'NA') || ' - ' || coalesce(CAST(year AS VARCHAR), 'NA') AS env
FROM merge_seasons
