-- Plots of each colour per genotype, and the code they settle on.
-- Uses: clean_field_books, clean_prior_season
WITH p AS (
    SELECT genotype, upper(trim(fc, E' \t\n\r\x0B\f')) AS fc, upper(trim(pub, E' \t\n\r\x0B\f')) AS pub
    FROM (SELECT genotype, fc, pub FROM (SELECT DISTINCT * FROM clean_field_books)
          UNION ALL SELECT genotype, fc, pub FROM clean_prior_season)
), c AS (
    SELECT genotype, CASE WHEN fc IN ('W', 'WHITE') THEN 1 WHEN fc IN ('P', 'PURPLE') THEN 2 WHEN fc IN ('P/W', 'W/P') THEN 4 END AS f,
           CASE WHEN pub IN ('G', 'GRAY') THEN 1 WHEN pub IN ('T', 'TAWNY', 'LT') THEN 2 WHEN pub IN ('G/T', 'T/G') THEN 4 END AS u
    FROM p
)
SELECT genotype, count(*) FILTER (f = 1) AS n_white, count(*) FILTER (f = 2) AS n_purple, count(*) FILTER (f = 4) AS n_fc_mixed,
       CASE WHEN min(f) = max(f) THEN min(f) WHEN min(f) < max(f) THEN 4 END AS fc_code,
       count(*) FILTER (u = 1) AS n_gray, count(*) FILTER (u = 2) AS n_tawny, count(*) FILTER (u = 4) AS n_pub_mixed,
       CASE WHEN min(u) = max(u) THEN min(u) WHEN min(u) < max(u) THEN 4 END AS pub_code
FROM c GROUP BY genotype
