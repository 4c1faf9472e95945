-- One row per merged plot and trait, missing values kept.
-- Uses: merge_plot_data
WITH m AS (SELECT *, oil_dry_basis + protein_dry_basis AS po FROM merge_plot_data)
SELECT test, loc, year, genotype, code, rep, plot, 'ht' AS trait, ht AS value FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'yield', yield FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'sdwt', sdwt FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'sq', sq FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'oil_dry_basis', oil_dry_basis FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'protein_dry_basis', protein_dry_basis FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'twt_weight', twt_weight FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'po', po FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'md', md FROM m
UNION ALL SELECT test, loc, year, genotype, code, rep, plot, 'lod', lod FROM m
