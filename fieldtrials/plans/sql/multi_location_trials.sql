-- Trials whose planned observations hold more than one site (NULL counts).
-- Uses: planned_observations
SELECT test, n_locs FROM (
    SELECT test, count(DISTINCT loc) + max(CASE WHEN loc IS NULL THEN 1 ELSE 0 END) AS n_locs
    FROM planned_observations GROUP BY test)
WHERE n_locs > 1
