-- Scans with positive moisture, protein and oil and a sample number.
WITH s AS (
    SELECT sample_id, date_time_of_analysis, source_file,
           upper(NULLIF(regexp_extract(sample_id, '(?i)nir-[0-9]+'), '')) AS nir_no,
           CASE WHEN lower(CAST(predicted_moisture_percent AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE predicted_moisture_percent END AS moisture,
           CASE WHEN lower(CAST(predicted_protein_dry_basis_percent AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE predicted_protein_dry_basis_percent END AS protein_dry_basis,
           CASE WHEN lower(CAST(predicted_oil_dry_basis_percent AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE predicted_oil_dry_basis_percent END AS oil_dry_basis
    FROM nir_scans
)
SELECT * FROM s
WHERE moisture > 0 AND protein_dry_basis > 0 AND oil_dry_basis > 0 AND nir_no IS NOT NULL
