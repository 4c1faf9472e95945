-- Each scan with the first 'nir-<digits>' in its ID, upper-cased.
SELECT sample_id, date_time_of_analysis, source_file,
       upper(NULLIF(regexp_extract(sample_id, '(?i)nir-[0-9]+'), '')) AS nir_no
FROM nir_scans
