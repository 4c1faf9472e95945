-- Clean readings that have a plot (null-safe on test, loc, genotype, rep).
-- Uses: clean_test_weight, clean_field_books
SELECT * FROM clean_test_weight r
WHERE EXISTS (SELECT 1 FROM clean_field_books p
              WHERE p.test IS NOT DISTINCT FROM r.test AND upper(p.loc) IS NOT DISTINCT FROM r.loc
                AND p.genotype IS NOT DISTINCT FROM r.genotype AND p.rep IS NOT DISTINCT FROM r.rep)
