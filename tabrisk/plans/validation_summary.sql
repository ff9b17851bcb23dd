WITH g AS (
  SELECT record_id, clinic_code, source_file, line_no, recorded_at, loaded_at, gender, age, hypertension, heart_disease, smoking_history, bmi, HbA1c_level, blood_glucose_level, diabetes, count(*) AS n FROM health_records GROUP BY ALL
), t AS (
  SELECT *, regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS tl FROM g
)
SELECT CAST(sum(n) AS BIGINT) AS rows,
  CAST(count(DISTINCT coalesce(CAST(CASE WHEN tl IN ('1', 'Positive') THEN 1 WHEN tl IN ('0', 'Negative') THEN 0 END AS VARCHAR), tl)) AS BIGINT) AS label_classes,
  CAST(sum(n * (CAST(gender IS NULL AS INTEGER) + CAST((age IS NULL OR isnan(age)) AS INTEGER) + CAST(hypertension IS NULL AS INTEGER) + CAST(heart_disease IS NULL AS INTEGER) + CAST(smoking_history IS NULL AS INTEGER) + CAST((bmi IS NULL OR isnan(bmi)) AS INTEGER) + CAST((HbA1c_level IS NULL OR isnan(HbA1c_level)) AS INTEGER) + CAST(blood_glucose_level IS NULL AS INTEGER) + CAST(diabetes IS NULL AS INTEGER))) AS BIGINT) AS missing_cells,
  CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
  CAST([] AS VARCHAR[]) AS missing_required,
  (sum(n) > 0 AND count(DISTINCT coalesce(CAST(CASE WHEN tl IN ('1', 'Positive') THEN 1 WHEN tl IN ('0', 'Negative') THEN 0 END AS VARCHAR), tl)) = 2) AS passed
FROM t
