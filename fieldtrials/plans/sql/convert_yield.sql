-- Plot yields of both seasons in grams and bushels per acre.
-- Uses: clean_prior_season, merge_plot_data
SELECT test, year, loc, genotype, rep, plot, yield AS yield_g, yield * 0.033 AS yield_bu FROM clean_prior_season
UNION ALL
SELECT test, year, loc, genotype, rep, plot, yield,
       yield * CASE WHEN loc IN ('KNS', 'LVR') THEN 0.0252 ELSE 0.0228 END
FROM merge_plot_data
