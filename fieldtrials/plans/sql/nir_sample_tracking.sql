-- How far the NIR sample of each plot planned for protein and oil has got.
-- Uses: clean_field_books, measurement_plan
WITH p AS (
    SELECT DISTINCT id, test, upper(loc) AS loc, genotype, code, rep, plot, year FROM clean_field_books f
    WHERE EXISTS (SELECT 1 FROM measurement_plan m
                  WHERE m.test = f.test AND m.trait = 'oil_dry_basis' AND m.reps_to_measure >= f.rep)
), s AS (
    SELECT DISTINCT upper(regexp_extract(sample_id, '(?i)nir-[0-9]+')) AS nir_no, sample_id, date_time_of_analysis AS t,
           predicted_moisture_percent AS m, predicted_protein_dry_basis_percent AS pr, predicted_oil_dry_basis_percent AS o
    FROM nir_scans
), numbers AS (
    SELECT p.id, m."NIR_No" AS nir_no, bool_or(coalesce(m.plant_no = p.genotype AND m."cross" = p.code, false)) AS fits
    FROM p JOIN nir_master m ON m.test = p.test AND m.loc = p.loc AND m.year = p.year AND m.color = p.rep AND m."Rows" = p.plot
    GROUP BY ALL
), scans AS (
    SELECT n.id, n.fits, s.t,
           coalesce(s.t IS NOT NULL AND s.m > 0 AND s.pr > 0 AND s.o > 0
                    AND lower(concat(s.m, s.pr, s.o)) NOT LIKE '%nan%', false) AS valid
    FROM numbers n JOIN s ON s.nir_no = n.nir_no
), c AS (
    SELECT id, (SELECT count(*) FROM numbers n WHERE n.id = p.id) AS n_numbers,
           (SELECT count(*) FROM scans x WHERE x.id = p.id) AS n_scans,
           (SELECT max(t) FROM scans x WHERE x.id = p.id) AS last_scan,
           (SELECT count(*) FROM scans x WHERE x.id = p.id AND valid) AS n_valid,
           (SELECT count(*) FROM scans x WHERE x.id = p.id AND valid AND fits) AS n_fits
    FROM p
)
SELECT p.id, p.test, p.loc, p.genotype, p.code, p.rep, p.plot, n_numbers, n_scans, last_scan,
       CASE WHEN n_numbers = 0 THEN 'no_number' WHEN n_scans = 0 THEN 'not_scanned' WHEN n_valid = 0 THEN 'invalid'
            WHEN n_fits = 0 THEN 'mismatch' ELSE 'measured' END AS stage
FROM p JOIN c ON c.id = p.id
