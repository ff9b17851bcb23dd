WITH per AS (
  SELECT upload_id, count(*) AS rows, count(*) FILTER (WHERE gender IS NULL OR age IS NULL OR isnan(age) OR hypertension IS NULL OR heart_disease IS NULL OR smoking_history IS NULL OR bmi IS NULL OR isnan(bmi) OR HbA1c_level IS NULL OR isnan(HbA1c_level) OR blood_glucose_level IS NULL) AS missing_rows,
    count(*) FILTER (WHERE (age IS NOT NULL AND NOT isnan(age) AND (age < 0 OR age > 120)) OR (bmi IS NOT NULL AND NOT isnan(bmi) AND (bmi < 10 OR bmi > 80)) OR (HbA1c_level IS NOT NULL AND NOT isnan(HbA1c_level) AND (HbA1c_level < 3 OR HbA1c_level > 12)) OR (blood_glucose_level IS NOT NULL AND (blood_glucose_level < 50 OR blood_glucose_level > 400)) OR (hypertension IS NOT NULL AND hypertension NOT IN (0, 1)) OR (heart_disease IS NOT NULL AND heart_disease NOT IN (0, 1)) OR (gender IS NOT NULL AND regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') NOT IN ('Female', 'Male', 'Other')) OR (smoking_history IS NOT NULL AND regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') NOT IN ('No Info', 'never', 'former', 'current', 'not current', 'ever'))) AS domain_rows, count(class) AS labelled_rows
  FROM upload_rows GROUP BY upload_id
)
SELECT u.upload_id, u.file_name, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(missing_rows, 0) AS BIGINT) AS missing_rows,
  CAST(coalesce(domain_rows, 0) AS BIGINT) AS domain_rows, CAST(coalesce(labelled_rows, 0) AS BIGINT) AS labelled_rows
FROM uploads u LEFT JOIN per USING (upload_id)
