-- Crude point prevalence per 100,000, whole cohort, per condition and prevalence date.
WITH dates AS (
  SELECT * FROM (VALUES (DATE '2001-07-01'), (DATE '2002-07-01'), (DATE '2003-07-01')) p(d)
), base AS (
  SELECT INDEX_DATE AS I, END_DATE AS X, COLUMNS('^BD_') FROM cohort
), stacked AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (E FOR Condition IN (COLUMNS('^BD_')))
), totals AS (
  SELECT Condition, d AS Date, count(*) FILTER (WHERE I <= d AND X >= d AND E <= d) AS Numerator,
    count(*) FILTER (WHERE I <= d AND X >= d) AS Denominator
  FROM stacked, dates GROUP BY Condition, d
), limits AS (
  -- Exact Poisson limits at alpha = 0.05 for counts 0-9 (chi-square quantiles, halved); Byar's formula from 10.
  SELECT * FROM (VALUES (0, NULL, 3.688879454113936),
    (1, 0.025317807984289842, 5.571643390938899),
    (2, 0.24220927854396473, 7.224687667723961),
    (3, 0.6186721228956005, 8.767273069742327),
    (4, 1.0898653736263255, 10.241588675403698),
    (5, 1.6234863901184227, 11.66833207932267),
    (6, 2.20189425349085, 13.059474022518685),
    (7, 2.814363051519863, 14.422675361702378),
    (8, 3.4538321767484996, 15.763189220193315),
    (9, 4.115373097378328, 17.08480345141917)) t(o, lo, hi)
), limited AS (
  SELECT t.*,
    CASE WHEN Numerator < 10 THEN l.lo
         ELSE Numerator * pow(1 - 1 / (9.0 * Numerator) - 1.959963984540054 / (3 * sqrt(Numerator)), 3) END AS L,
    CASE WHEN Numerator < 10 THEN l.hi
         ELSE (Numerator + 1) * pow(1 - 1 / (9.0 * (Numerator + 1)) + 1.959963984540054 / (3 * sqrt(Numerator + 1)), 3) END AS U
  FROM totals t LEFT JOIN limits l ON l.o = t.Numerator
)
SELECT Condition, 'Overall' AS "Group", '' AS Subgroup, Date, Numerator, Denominator,
  CASE WHEN Denominator <> 0 THEN 100000.0 * Numerator / Denominator END AS Prevalence,
  CASE WHEN Denominator <> 0 THEN 100000.0 * L / Denominator END AS Lower_CI,
  CASE WHEN Denominator <> 0 THEN 100000.0 * U / Denominator END AS Upper_CI
FROM limited
