-- Fate of every raw scan and reading, counted per export file.
-- Uses: clean_field_books
WITH s AS (
    SELECT source_file, upper(NULLIF(regexp_extract(sample_id, '(?i)nir-[0-9]+'), '')) AS nir_no, date_time_of_analysis AS t,
           coalesce(predicted_moisture_percent > 0 AND predicted_protein_dry_basis_percent > 0 AND predicted_oil_dry_basis_percent > 0
                    AND lower(concat(predicted_moisture_percent, predicted_protein_dry_basis_percent, predicted_oil_dry_basis_percent))
                        NOT LIKE '%nan%', false) AS valid
    FROM nir_scans
), latest AS (
    SELECT nir_no, max(t) AS latest FROM s WHERE valid GROUP BY nir_no
), scans AS (
    SELECT 'nir' AS instrument, source_file,
           CASE WHEN s.nir_no IS NULL THEN 'no_number' WHEN NOT valid THEN 'invalid' WHEN t IS NULL THEN 'no_time'
                WHEN t < latest THEN 'superseded'
                WHEN NOT EXISTS (SELECT 1 FROM nir_master m WHERE m."NIR_No" = s.nir_no) THEN 'unknown_number'
                WHEN NOT EXISTS (SELECT 1 FROM nir_master m JOIN clean_field_books p
                                 ON p.test = m.test AND upper(p.loc) = m.loc AND p.year = m.year AND p.genotype = m.plant_no
                                    AND p.code = m."cross" AND p.rep = m.color AND p.plot = m."Rows"
                                 WHERE m."NIR_No" = s.nir_no) THEN 'no_plot'
                ELSE 'used' END AS fate
    FROM s LEFT JOIN latest ON latest.nir_no = s.nir_no
), p AS (
    SELECT source_file, date_time AS t, string_split(sample_id, '_') AS p FROM twt_readings
), r AS (
    SELECT source_file, t,
           CASE WHEN strpos(p[3], 'cvt') > 0
                THEN substr(p[3], 1, strpos(p[3], 'cvt') - 1) || 'CVT' || substr(p[3], strpos(p[3], 'cvt') + 3) ELSE p[3] END AS test,
           CASE WHEN strpos(p[2], 'check-a38') > 0
                THEN substr(p[2], 1, strpos(p[2], 'check-a38') - 1) || 'CHECK-A38' || substr(p[2], strpos(p[2], 'check-a38') + 9)
                ELSE p[2] END AS genotype,
           upper(p[4]) AS loc, TRY_CAST(trim(p[5]) AS BIGINT) AS year, TRY_CAST(trim(p[6]) AS BIGINT) AS rep,
           lower(source_file) LIKE '%.csv' OR lower(source_file) LIKE '%.xlsx' AS readable
    FROM p
), u AS (
    SELECT *, coalesce(rep < 5 AND NOT (coalesce(starts_with(test, 'FQS '), false) AND rep >= 4), false) AS usable FROM r
), w AS (
    SELECT *, max(t) FILTER (readable AND usable) OVER (PARTITION BY test, genotype, loc, rep) AS latest FROM u
), readings AS (
    SELECT 'test_weight' AS instrument, source_file,
           CASE WHEN NOT readable THEN 'unread_file' WHEN NOT usable THEN 'bad_rep' WHEN t IS NULL THEN 'no_time'
                WHEN t < latest THEN 'superseded'
                WHEN NOT EXISTS (SELECT 1 FROM clean_field_books f
                                 WHERE f.test IS NOT DISTINCT FROM w.test AND upper(f.loc) IS NOT DISTINCT FROM w.loc
                                   AND f.genotype IS NOT DISTINCT FROM w.genotype AND f.rep IS NOT DISTINCT FROM w.rep
                                   AND f.year IS NOT DISTINCT FROM w.year) THEN 'no_plot'
                ELSE 'used' END AS fate
    FROM w
)
SELECT instrument, source_file, fate, count(*) AS n_rows
FROM (SELECT * FROM scans UNION ALL SELECT * FROM readings) GROUP BY ALL
