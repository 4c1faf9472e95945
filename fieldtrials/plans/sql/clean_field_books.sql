-- Typed plot table: trait cells read as plain decimal numbers, else NULL.
SELECT id, test, loc, year, genotype, code, rep, plot, notes, note1, note2, fc, pub,
       CASE WHEN regexp_full_match(trim(md, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(md, E' \t\n\r\x0B\f') AS DOUBLE) END AS md,
       CASE WHEN regexp_full_match(trim(ht, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(ht, E' \t\n\r\x0B\f') AS DOUBLE) END AS ht,
       CASE WHEN regexp_full_match(trim(lod, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(lod, E' \t\n\r\x0B\f') AS DOUBLE) END AS lod,
       CASE WHEN regexp_full_match(trim(yield, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(yield, E' \t\n\r\x0B\f') AS DOUBLE) END AS yield,
       CASE WHEN regexp_full_match(trim(sdwt, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sdwt, E' \t\n\r\x0B\f') AS DOUBLE) END AS sdwt,
       CASE WHEN regexp_full_match(trim(sq, E' \t\n\r\x0B\f'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sq, E' \t\n\r\x0B\f') AS DOUBLE) END AS sq
FROM field_book
