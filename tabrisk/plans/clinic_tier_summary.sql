WITH rec AS (
  SELECT DISTINCT record_id, regexp_replace(clinic_code, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS clinic_code, regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS gender,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age, hypertension, heart_disease,
    regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS smoking_history,
    CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
    CASE WHEN isnan(HbA1c_level) THEN NULL ELSE HbA1c_level END AS HbA1c_level, blood_glucose_level,
    CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS label
  FROM health_records
), terms AS (SELECT DISTINCT * FROM model_terms),
x AS (
  SELECT r.record_id, t.intercept, t.weight * (CASE WHEN NOT starts_with(t.feature, 'cat__') THEN coalesce((CASE WHEN CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END IS NULL OR isnan(CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END) THEN t.fill_number ELSE CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END END - coalesce(t.center, 0.0)) / coalesce(nullif(t.spread, 0.0), 1.0), 0.0) ELSE CASE WHEN coalesce(coalesce(CASE t.source_column WHEN 'gender' THEN r.gender WHEN 'smoking_history' THEN r.smoking_history END, t.fill_level) = t.level, false) THEN 1.0 ELSE 0.0 END END) AS wx
  FROM rec r CROSS JOIN terms t WHERE t.model_id = 101
), p AS (
  SELECT record_id, 1.0 / (1.0 + exp(-(max(intercept) + sum(wx)))) AS p FROM x GROUP BY record_id
), s AS (SELECT rec.*, p.p FROM rec JOIN p USING (record_id))
SELECT clinic_code, CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.5 THEN 'watch' ELSE 'low' END AS risk_tier,
  CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS unknown_labels
FROM s GROUP BY ALL
