WITH pf AS (
  SELECT row_number() OVER () AS rid, submission_id, channel, submitted_at, CASE WHEN length(regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) > 0 THEN regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END AS p_gender, CASE WHEN regexp_full_match(regexp_replace(age, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(age, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(age, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_age, CASE WHEN regexp_replace(hypertension, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '1' THEN 1 WHEN regexp_replace(hypertension, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '0' THEN 0 END AS p_hypertension, CASE WHEN regexp_replace(heart_disease, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '1' THEN 1 WHEN regexp_replace(heart_disease, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') = '0' THEN 0 END AS p_heart_disease, CASE WHEN length(regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g')) > 0 THEN regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') END AS p_smoking_history, CASE WHEN regexp_full_match(regexp_replace(bmi, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(bmi, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(bmi, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_bmi, CASE WHEN regexp_full_match(regexp_replace(HbA1c_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(HbA1c_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(HbA1c_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_HbA1c_level, CASE WHEN regexp_full_match(regexp_replace(blood_glucose_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(blood_glucose_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(blood_glucose_level, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS DOUBLE) END AS p_blood_glucose_level
  FROM intake_forms
), pe AS (
  SELECT *, coalesce(CASE WHEN p_gender IS NULL THEN 'gender' END, CASE WHEN p_age IS NULL THEN 'age' END, CASE WHEN p_hypertension IS NULL THEN 'hypertension' END, CASE WHEN p_heart_disease IS NULL THEN 'heart_disease' END, CASE WHEN p_smoking_history IS NULL THEN 'smoking_history' END, CASE WHEN p_bmi IS NULL THEN 'bmi' END, CASE WHEN p_HbA1c_level IS NULL THEN 'HbA1c_level' END, CASE WHEN p_blood_glucose_level IS NULL THEN 'blood_glucose_level' END) AS error_field FROM pf
), r AS (
  SELECT rid, submission_id, submitted_at, channel, error_field, p_gender AS gender, p_age AS age, p_hypertension AS hypertension, p_heart_disease AS heart_disease, p_smoking_history AS smoking_history, p_bmi AS bmi, p_HbA1c_level AS HbA1c_level, p_blood_glucose_level AS blood_glucose_level
  FROM pe
), terms AS (SELECT DISTINCT * FROM model_terms),
x AS (
  SELECT r.rid, r.submission_id, r.submitted_at, r.channel, r.error_field, t.intercept, t.weight * (CASE WHEN NOT starts_with(t.feature, 'cat__') THEN coalesce((CASE WHEN CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END IS NULL OR isnan(CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END) THEN t.fill_number ELSE CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END END - coalesce(t.center, 0.0)) / coalesce(nullif(t.spread, 0.0), 1.0), 0.0) ELSE CASE WHEN coalesce(coalesce(CASE t.source_column WHEN 'gender' THEN r.gender WHEN 'smoking_history' THEN r.smoking_history END, t.fill_level) = t.level, false) THEN 1.0 ELSE 0.0 END END) AS wx
  FROM r CROSS JOIN terms t WHERE t.model_id = 101
), p AS (
  SELECT rid, submission_id, submitted_at, channel, error_field, 1.0 / (1.0 + exp(-(max(intercept) + sum(wx)))) AS p
  FROM x GROUP BY ALL
), o AS (
  SELECT submission_id, timezone('UTC', submitted_at) AS submitted_at, channel,
    CASE WHEN error_field IS NULL THEN 'scored' ELSE 'rejected' END AS status, error_field,
    CASE WHEN error_field IS NULL THEN CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.5 THEN 'watch' ELSE 'low' END END AS risk_tier,
    CASE WHEN error_field IS NULL THEN round_even(p, 4) END AS positive_probability
  FROM p
)
SELECT submission_id, submitted_at, status, error_field, risk_tier, positive_probability FROM o
