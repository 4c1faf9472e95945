-- Parsed test-weight fields with the first 'cvt' and 'check-a38' fixed.
-- Uses: split_twt_sample_id
SELECT sample_id, source_file, date_time,
       CASE WHEN strpos(test, 'cvt') > 0
            THEN substr(test, 1, strpos(test, 'cvt') - 1) || 'CVT' || substr(test, strpos(test, 'cvt') + 3)
            ELSE test END AS test,
       CASE WHEN strpos(genotype, 'check-a38') > 0
            THEN substr(genotype, 1, strpos(genotype, 'check-a38') - 1) || 'CHECK-A38' || substr(genotype, strpos(genotype, 'check-a38') + 9)
            ELSE genotype END AS genotype,
       upper(loc) AS loc
FROM split_twt_sample_id
