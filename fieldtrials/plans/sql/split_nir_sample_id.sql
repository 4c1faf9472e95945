-- The seven '_'-separated fields of NIR scan IDs; a year holding 'nir' is blanked.
WITH p AS (SELECT sample_id, source_file, string_split(sample_id, '_') AS s FROM nir_scans)
SELECT sample_id, source_file,
       CASE WHEN strpos(s[1], 'nir') > 0 THEN NULL ELSE s[1] END AS year,
       s[2] AS loc, s[3] AS test, s[4] AS code, s[5] AS genotype, s[6] AS rep, s[7] AS nir_piece
FROM p
