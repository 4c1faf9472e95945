-- Prior-season cells equal to '.', '' or 'NA' read as NULL.
SELECT CASE WHEN genotype IN ('.', '', 'NA') THEN NULL ELSE genotype END AS genotype,
       CASE WHEN loc IN ('.', '', 'NA') THEN NULL ELSE loc END AS loc,
       CASE WHEN test IN ('.', '', 'NA') THEN NULL ELSE test END AS test,
       CASE WHEN year IN ('.', '', 'NA') THEN NULL ELSE year END AS year,
       CASE WHEN rep IN ('.', '', 'NA') THEN NULL ELSE rep END AS rep,
       CASE WHEN code IN ('.', '', 'NA') THEN NULL ELSE code END AS code,
       CASE WHEN plot IN ('.', '', 'NA') THEN NULL ELSE plot END AS plot,
       CASE WHEN fc IN ('.', '', 'NA') THEN NULL ELSE fc END AS fc,
       CASE WHEN md IN ('.', '', 'NA') THEN NULL ELSE md END AS md,
       CASE WHEN pc IN ('.', '', 'NA') THEN NULL ELSE pc END AS pc,
       CASE WHEN lod IN ('.', '', 'NA') THEN NULL ELSE lod END AS lod,
       CASE WHEN ht IN ('.', '', 'NA') THEN NULL ELSE ht END AS ht,
       CASE WHEN yield IN ('.', '', 'NA') THEN NULL ELSE yield END AS yield,
       CASE WHEN sdwt IN ('.', '', 'NA') THEN NULL ELSE sdwt END AS sdwt,
       CASE WHEN sq IN ('.', '', 'NA') THEN NULL ELSE sq END AS sq,
       CASE WHEN protein_dry_basis IN ('.', '', 'NA') THEN NULL ELSE protein_dry_basis END AS protein_dry_basis,
       CASE WHEN oil_dry_basis IN ('.', '', 'NA') THEN NULL ELSE oil_dry_basis END AS oil_dry_basis
FROM prior_season
