-- Size and shape of every trial, exact repeated plot rows counted once.
-- Uses: clean_field_books
SELECT test, count(*) AS n_plots, count(DISTINCT upper(loc)) AS n_sites,
       count(DISTINCT genotype) AS n_genotypes, count(DISTINCT code) AS n_codes, max(rep) AS max_rep
FROM (SELECT DISTINCT * FROM clean_field_books)
GROUP BY test
