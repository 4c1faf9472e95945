-- Scans with no sample number, or a number the master does not know.
-- Uses: extract_nir_number
SELECT sample_id, date_time_of_analysis, source_file, nir_no,
       CASE WHEN nir_no IS NULL THEN 'no_number' ELSE 'no_master' END AS reason
FROM extract_nir_number e
WHERE nir_no IS NULL OR NOT EXISTS (SELECT 1 FROM nir_master m WHERE m."NIR_No" = e.nir_no)
