-- Genotypes of either season, flagged when grown in both.
-- Uses: clean_prior_season, clean_field_books
SELECT genotype, bool_or(s = 1) AND bool_or(s = 2) AS in_both
FROM (SELECT genotype, 1 AS s FROM clean_prior_season UNION ALL SELECT genotype, 2 FROM clean_field_books)
GROUP BY genotype
