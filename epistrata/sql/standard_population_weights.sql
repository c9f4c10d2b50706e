-- Standard population weight per age band [lo, hi) and sex.
WITH p AS (
  SELECT CASE WHEN trim(Age) = '90+' THEN 90 ELSE TRY_CAST(trim(Age) AS INTEGER) END AS age,
         CASE Sex WHEN 'Female' THEN 'F' WHEN 'Male' THEN 'M' END AS SEX, Count
  FROM standard_population WHERE trim(Age) <> 'Total'
)
SELECT CASE WHEN age < 16 THEN '0-16' WHEN age < 30 THEN '17-30' WHEN age < 40 THEN '31-40' WHEN age < 50 THEN '41-50'
            WHEN age < 60 THEN '51-60' WHEN age < 70 THEN '61-70' WHEN age < 80 THEN '71-80' WHEN age < 115 THEN '81+' END
         AS AGE_CATEGORY, SEX, CAST(sum(Count) AS BIGINT) AS weight
FROM p WHERE age >= 0 AND age < 115 AND SEX IS NOT NULL GROUP BY ALL
