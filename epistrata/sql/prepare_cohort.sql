-- The cleaned cohort without its source column.
SELECT * EXCLUDE (SOURCE) FROM cohort
