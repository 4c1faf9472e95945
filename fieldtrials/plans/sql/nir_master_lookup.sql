-- Each scan with every master row of its sample number (left join).
-- Uses: extract_nir_number
SELECT e.sample_id, e.date_time_of_analysis, e.source_file, e.nir_no, m.test, m."cross" AS code,
       m."Rows" AS plot, m.color AS rep, m.plant_no AS genotype, m.loc, m.year
FROM extract_nir_number e LEFT JOIN nir_master m ON m."NIR_No" = e.nir_no
