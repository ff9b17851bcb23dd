SELECT DISTINCT record_id, regexp_replace(clinic_code, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS clinic_code, timezone('UTC', recorded_at) AS recorded_at,
  timezone('UTC', loaded_at) AS loaded_at, regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS gender,
  CASE WHEN isnan(age) THEN NULL ELSE age END AS age, hypertension, heart_disease,
  regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS smoking_history, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
  CASE WHEN isnan(HbA1c_level) THEN NULL ELSE HbA1c_level END AS HbA1c_level, blood_glucose_level,
  CAST(CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS INTEGER) AS diabetes
FROM health_records
WHERE CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END IS NOT NULL
