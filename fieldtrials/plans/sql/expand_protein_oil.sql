-- Each 'protein/oil' request as oil, protein and their sum.
-- Uses: clean_protocols
SELECT x.trait, c.reps_to_measure, c.test_name
FROM clean_protocols c, (VALUES ('oil_dry_basis'), ('protein_dry_basis'), ('po')) AS x(trait)
WHERE c.trait = 'protein/oil'
