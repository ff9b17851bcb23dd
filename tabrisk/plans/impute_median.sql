WITH tr AS (
  SELECT * FROM (
    SELECT DISTINCT record_id, regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS gender,
      CASE WHEN isnan(age) THEN NULL ELSE age END AS age, hypertension, heart_disease,
      regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS smoking_history,
      CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
      CASE WHEN isnan(HbA1c_level) THEN NULL ELSE HbA1c_level END AS HbA1c_level, blood_glucose_level,
      CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS label
    FROM health_records
  ) WHERE label IS NOT NULL
), num AS (
  SELECT 'age' AS column_name, 1 AS pos, count(age) AS p, count(*) - count(age) AS m, median(CAST(age AS DOUBLE)) AS med FROM tr
UNION ALL
  SELECT 'hypertension' AS column_name, 2 AS pos, count(hypertension) AS p, count(*) - count(hypertension) AS m, median(CAST(hypertension AS DOUBLE)) AS med FROM tr
UNION ALL
  SELECT 'heart_disease' AS column_name, 3 AS pos, count(heart_disease) AS p, count(*) - count(heart_disease) AS m, median(CAST(heart_disease AS DOUBLE)) AS med FROM tr
UNION ALL
  SELECT 'bmi' AS column_name, 4 AS pos, count(bmi) AS p, count(*) - count(bmi) AS m, median(CAST(bmi AS DOUBLE)) AS med FROM tr
UNION ALL
  SELECT 'HbA1c_level' AS column_name, 5 AS pos, count(HbA1c_level) AS p, count(*) - count(HbA1c_level) AS m, median(CAST(HbA1c_level AS DOUBLE)) AS med FROM tr
UNION ALL
  SELECT 'blood_glucose_level' AS column_name, 6 AS pos, count(blood_glucose_level) AS p, count(*) - count(blood_glucose_level) AS m, median(CAST(blood_glucose_level AS DOUBLE)) AS med FROM tr
)
SELECT column_name, CAST(p AS BIGINT) AS non_missing, CAST(m AS BIGINT) AS filled, med AS fill_value FROM num WHERE p > 0
