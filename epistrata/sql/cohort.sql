-- The cleaned cohort: one row per kept patient of both extracts, dates typed.
WITH a_latest AS (
  SELECT * FROM extract_a
  WHERE RECEIVED_AT = (SELECT max(RECEIVED_AT) FROM extract_a x WHERE x.PATIENT_ID = extract_a.PATIENT_ID)
), a_dedup AS (
  SELECT DISTINCT * FROM a_latest
  WHERE PATIENT_ID IN (SELECT PATIENT_ID FROM (SELECT DISTINCT * FROM a_latest) GROUP BY PATIENT_ID HAVING count(*) = 1)
), b_latest AS (
  SELECT * FROM extract_b
  WHERE RECEIVED_AT = (SELECT max(RECEIVED_AT) FROM extract_b x WHERE x.PATIENT_ID = extract_b.PATIENT_ID)
), b_dedup AS (
  SELECT DISTINCT * FROM b_latest
  WHERE PATIENT_ID IN (SELECT PATIENT_ID FROM (SELECT DISTINCT * FROM b_latest) GROUP BY PATIENT_ID HAVING count(*) = 1)
), migration AS (
  SELECT 'p' || CAST(pracid_a AS VARCHAR) AS practice_a, 'p' || CAST(arg_max(pracid_b, line_no) AS VARCHAR) AS practice_b
  FROM practice_migrations GROUP BY pracid_a
), migrated AS (
  SELECT practice_a FROM migration WHERE practice_b IN (SELECT PRACTICE_ID FROM extract_b WHERE PRACTICE_ID IS NOT NULL)
), stacked AS (
  SELECT PATIENT_ID, PRACTICE_ID, PRACTICE_PATIENT_ID, INDEX_DATE, END_DATE, SEX, AGE, AGE_CATEGORY, REGION,
         ETHNICITY, IMD_DECILE,
         NULLIF(BD_MEDI__CPRDAURUM_ASTHMA__2, '') AS BD_ASTHMA, NULLIF(BD_MEDI__CPRDAURUM_COPD__4, '') AS BD_COPD,
         NULLIF(BD_MEDI__CPRDAURUM_ATRIALFIBRILLATION__1, '') AS BD_ATRIAL_FIBRILLATION,
         NULLIF(BD_MEDI__CPRDAURUM_TYPE2DIABETES__11, '') AS BD_TYPE2_DIABETES,
         NULLIF(BD_MEDI__CPRDAURUM_DEPRESSION__3, '') AS BD_DEPRESSION,
         NULLIF(BD_MEDI__CPRDAURUM_EPILEPSY__2, '') AS BD_EPILEPSY,
         NULLIF(BD_MEDI__CPRDAURUM_HYPERTENSION__6, '') AS BD_HYPERTENSION,
         NULLIF(BD_MEDI__CPRDAURUM_PSORIASIS__1, '') AS BD_PSORIASIS, NULL AS BD_GOUT,
         NULLIF(BD_MEDI__CPRDAURUM_HEARTFAILURE__2, '') AS BD_HEART_FAILURE,
         NULLIF(BD_MEDI__CPRDAURUM_ACTINICKERATOSIS__5, '') AS BD_ACTINIC_KERATOSIS,
         NULLIF(BD_MEDI__CPRDAURUM_OSTEOPOROSIS__9, '') AS BD_OSTEOPOROSIS, RECEIVED_AT, 'B' AS SOURCE
  FROM b_dedup
  UNION ALL
  SELECT PATIENT_ID, PRACTICE_ID, PRACTICE_PATIENT_ID, INDEX_DATE, END_DATE, SEX, AGE, AGE_CATEGORY, REGION,
         NULL AS ETHNICITY, IMD_DECILE,
         NULLIF(BD_MEDI__CPRD_ASTHMA__3, ''), NULLIF(BD_MEDI__CPRD_COPD__1, ''),
         NULLIF(BD_MEDI__CPRD_ATRIAL_FIBRILLATION__2, ''), NULLIF(BD_MEDI__CPRD_TYPE2_DIABETES__4, ''),
         NULLIF(BD_MEDI__CPRD_DEPRESSION__7, ''), NULLIF(BD_MEDI__CPRD_EPILEPSY__1, ''),
         NULLIF(BD_MEDI__CPRD_HYPERTENSION__5, ''), NULLIF(BD_MEDI__CPRD_PSORIASIS__2, ''),
         NULLIF(BD_MEDI__CPRD_GOUT__1, ''), NULLIF(BD_MEDI__CPRD_HEART_FAILURE__3, ''),
         NULLIF(BD_MEDI__CPRD_ACTINIC_KERATOSIS__2, ''), NULL AS BD_OSTEOPOROSIS, RECEIVED_AT, 'A' AS SOURCE
  FROM a_dedup
  WHERE PRACTICE_ID IS NULL OR PRACTICE_ID NOT IN (SELECT practice_a FROM migrated)
), valid AS (
  SELECT * FROM stacked
  WHERE NOT (NULLIF(INDEX_DATE, '') IS NOT NULL AND NOT coalesce(regexp_full_match(INDEX_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                                AND try_strptime(INDEX_DATE, '%Y-%m-%d') IS NOT NULL, false))
    AND NOT (NULLIF(END_DATE, '') IS NOT NULL AND NOT coalesce(regexp_full_match(END_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                              AND try_strptime(END_DATE, '%Y-%m-%d') IS NOT NULL, false))
), patient_imd AS (
  SELECT CAST(patid AS VARCHAR) AS pid, arg_max_null(imd_decile, line_no) AS v FROM patient_deprivation GROUP BY patid
), practice_imd AS (
  SELECT 'p' || CAST(pracid AS VARCHAR) AS prac, regexp_replace(arg_max_null(imd_decile, line_no), '[^A-Za-z0-9_]', '', 'g') AS v
  FROM practice_deprivation GROUP BY pracid
)
SELECT v.PATIENT_ID, NULLIF(v.PRACTICE_ID, '') AS PRACTICE_ID, NULLIF(v.PRACTICE_PATIENT_ID, '') AS PRACTICE_PATIENT_ID,
    CASE WHEN regexp_full_match(v.INDEX_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.INDEX_DATE, '%Y-%m-%d') AS DATE) END AS INDEX_DATE,
    CASE WHEN regexp_full_match(v.END_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.END_DATE, '%Y-%m-%d') AS DATE) END AS END_DATE,
    NULLIF(v.SEX, '') AS SEX,
    CASE WHEN regexp_full_match(v.AGE, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(v.AGE) AS INTEGER) END AS AGE,
    NULLIF(v.AGE_CATEGORY, '') AS AGE_CATEGORY, NULLIF(v.REGION, '') AS REGION, NULLIF(v.ETHNICITY, '') AS ETHNICITY,
    NULLIF(v.IMD_DECILE, '') AS IMD_DECILE,
    CASE WHEN regexp_full_match(v.BD_ASTHMA, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_ASTHMA, '%Y-%m-%d') AS DATE) END AS BD_ASTHMA,
    CASE WHEN regexp_full_match(v.BD_COPD, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_COPD, '%Y-%m-%d') AS DATE) END AS BD_COPD,
    CASE WHEN regexp_full_match(v.BD_ATRIAL_FIBRILLATION, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_ATRIAL_FIBRILLATION, '%Y-%m-%d') AS DATE) END AS BD_ATRIAL_FIBRILLATION,
    CASE WHEN regexp_full_match(v.BD_TYPE2_DIABETES, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_TYPE2_DIABETES, '%Y-%m-%d') AS DATE) END AS BD_TYPE2_DIABETES,
    CASE WHEN regexp_full_match(v.BD_DEPRESSION, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_DEPRESSION, '%Y-%m-%d') AS DATE) END AS BD_DEPRESSION,
    CASE WHEN regexp_full_match(v.BD_EPILEPSY, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_EPILEPSY, '%Y-%m-%d') AS DATE) END AS BD_EPILEPSY,
    CASE WHEN regexp_full_match(v.BD_HYPERTENSION, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_HYPERTENSION, '%Y-%m-%d') AS DATE) END AS BD_HYPERTENSION,
    CASE WHEN regexp_full_match(v.BD_PSORIASIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_PSORIASIS, '%Y-%m-%d') AS DATE) END AS BD_PSORIASIS,
    CASE WHEN regexp_full_match(v.BD_GOUT, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_GOUT, '%Y-%m-%d') AS DATE) END AS BD_GOUT,
    CASE WHEN regexp_full_match(v.BD_HEART_FAILURE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_HEART_FAILURE, '%Y-%m-%d') AS DATE) END AS BD_HEART_FAILURE,
    CASE WHEN regexp_full_match(v.BD_ACTINIC_KERATOSIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_ACTINIC_KERATOSIS, '%Y-%m-%d') AS DATE) END AS BD_ACTINIC_KERATOSIS,
    CASE WHEN regexp_full_match(v.BD_OSTEOPOROSIS, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(v.BD_OSTEOPOROSIS, '%Y-%m-%d') AS DATE) END AS BD_OSTEOPOROSIS,
    v.RECEIVED_AT,
    NULLIF(h.SEX, '') AS SEX_right, NULLIF(h.first_admission, '') AS first_admission,
    NULLIF(h.last_discharge, '') AS last_discharge, h.n_admissions, h.total_bed_days, NULLIF(h.diag_codes, '') AS diag_codes,
    NULLIF(pi.v, '') AS IMD_patid, NULLIF(qi.v, '') AS IMD_pracid,
    CASE WHEN regexp_full_match(v.IMD_DECILE, '\s*[+-]?[0-9]+\s*') THEN
      CASE TRY_CAST(trim(v.IMD_DECILE) AS INTEGER) WHEN 1 THEN 'Q1 (most deprived)' WHEN 2 THEN 'Q1 (most deprived)'
        WHEN 3 THEN 'Q2' WHEN 4 THEN 'Q2' WHEN 5 THEN 'Q3' WHEN 6 THEN 'Q3' WHEN 7 THEN 'Q4' WHEN 8 THEN 'Q4'
        WHEN 9 THEN 'Q5 (least deprived)' WHEN 10 THEN 'Q5 (least deprived)' END END AS IMD_QUINTILE,
    CASE WHEN regexp_full_match(v.AGE, '\s*[+-]?[0-9]+\s*') THEN
      CASE WHEN TRY_CAST(trim(v.AGE) AS INTEGER) < 18 THEN 'Under 18' ELSE '18 and over' END END AS AGE_BINARY,
    v.SOURCE
FROM valid v
LEFT JOIN hospital_records h ON v.PATIENT_ID = CAST(h.patid AS VARCHAR)
LEFT JOIN patient_imd pi ON v.PATIENT_ID = pi.pid
LEFT JOIN practice_imd qi ON v.PRACTICE_ID = qi.prac
