-- Lead-sheet trait rows with trait and trial name trimmed.
SELECT trim(trait, E' \t\n\r\x0B\f') AS trait, reps_to_measure, trim(test_name, E' \t\n\r\x0B\f') AS test_name
FROM protocol_traits
