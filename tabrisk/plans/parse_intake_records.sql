WITH pf AS (
  SELECT submission_id, channel, submitted_at, CASE WHEN length(regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) > 0 THEN regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END AS p_gender, CASE WHEN regexp_full_match(regexp_replace(age, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(age, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(age, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_age, CASE WHEN regexp_replace(hypertension, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '1' THEN 1 WHEN regexp_replace(hypertension, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '0' THEN 0 END AS p_hypertension, CASE WHEN regexp_replace(heart_disease, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '1' THEN 1 WHEN regexp_replace(heart_disease, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '0' THEN 0 END AS p_heart_disease, CASE WHEN length(regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) > 0 THEN regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END AS p_smoking_history, CASE WHEN regexp_full_match(regexp_replace(bmi, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(bmi, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(bmi, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_bmi, CASE WHEN regexp_full_match(regexp_replace(HbA1c_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(HbA1c_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(HbA1c_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_HbA1c_level, CASE WHEN regexp_full_match(regexp_replace(blood_glucose_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(blood_glucose_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(blood_glucose_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_blood_glucose_level
  FROM intake_forms
), pe AS (
  SELECT *, coalesce(CASE WHEN p_gender IS NULL THEN 'gender' END, CASE WHEN p_age IS NULL THEN 'age' END, CASE WHEN p_hypertension IS NULL THEN 'hypertension' END, CASE WHEN p_heart_disease IS NULL THEN 'heart_disease' END, CASE WHEN p_smoking_history IS NULL THEN 'smoking_history' END, CASE WHEN p_bmi IS NULL THEN 'bmi' END, CASE WHEN p_HbA1c_level IS NULL THEN 'HbA1c_level' END, CASE WHEN p_blood_glucose_level IS NULL THEN 'blood_glucose_level' END) AS error_field FROM pf
)
SELECT submission_id, error_field IS NULL AS accepted, error_field, CASE WHEN error_field IS NULL THEN p_gender END AS gender, CASE WHEN error_field IS NULL THEN p_age END AS age, CASE WHEN error_field IS NULL THEN p_hypertension END AS hypertension, CASE WHEN error_field IS NULL THEN p_heart_disease END AS heart_disease, CASE WHEN error_field IS NULL THEN p_smoking_history END AS smoking_history, CASE WHEN error_field IS NULL THEN p_bmi END AS bmi, CASE WHEN error_field IS NULL THEN p_HbA1c_level END AS HbA1c_level, CASE WHEN error_field IS NULL THEN p_blood_glucose_level END AS blood_glucose_level
FROM pe
