-- Each sample number's valid scans at its latest time, ties kept.
-- Uses: valid_nir_scans
SELECT * FROM valid_nir_scans v
WHERE date_time_of_analysis = (SELECT max(date_time_of_analysis) FROM valid_nir_scans w WHERE w.nir_no = v.nir_no)
