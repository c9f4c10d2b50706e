-- Each cohort row paired with the incidence periods it overlaps, with its days in each.
SELECT PATIENT_ID, a AS Date, b AS period_end, CAST(date_diff('day', greatest(INDEX_DATE, a), least(END_DATE, b)) AS INTEGER) AS days
FROM cohort, (VALUES (DATE '2001-01-01', DATE '2002-01-01'), (DATE '2002-01-01', DATE '2003-01-01'),
                     (DATE '2003-01-01', DATE '2004-01-01')) p(a, b)
WHERE END_DATE >= a AND INDEX_DATE < b
