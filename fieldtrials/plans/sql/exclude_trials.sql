-- Prior-season plots without the excluded trials; a missing trial stays.
-- Uses: clean_prior_season
SELECT * FROM clean_prior_season WHERE test IS NULL OR NOT starts_with(test, 'EPT Oil ')
