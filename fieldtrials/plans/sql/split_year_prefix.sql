-- Distinct lead-sheet trial names split into season year and trial.
-- Uses: clean_protocols
SELECT test_name,
       CASE WHEN regexp_full_match(substr(test_name, 1, 4), '[0-9]{4}') THEN CAST(substr(test_name, 1, 4) AS BIGINT) END AS year,
       regexp_replace(test_name, '^(2020|2021) ', '') AS test
FROM (SELECT DISTINCT test_name FROM clean_protocols)
