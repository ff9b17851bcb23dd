WITH rec AS (
  SELECT DISTINCT record_id, regexp_replace(clinic_code, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS clinic_code, regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS gender,
    CASE WHEN isnan(age) THEN NULL ELSE age END AS age, hypertension, heart_disease,
    regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS smoking_history,
    CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
    CASE WHEN isnan(HbA1c_level) THEN NULL ELSE HbA1c_level END AS HbA1c_level, blood_glucose_level,
    CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS label
  FROM health_records
), terms AS (SELECT DISTINCT * FROM model_terms), lin AS (SELECT * FROM terms WHERE family = 'logistic'),
sc AS (
  SELECT model_id, CASE WHEN max(abs(CAST(weight AS FLOAT))) > 0 THEN CAST(max(abs(CAST(weight AS FLOAT))) / CAST(127 AS FLOAT) AS FLOAT)
                        ELSE CAST(1 AS FLOAT) END AS scale
  FROM lin GROUP BY model_id
), q AS (
  SELECT lin.*, sc.scale,
    CAST(least(greatest(round_even(CAST(CAST(weight AS FLOAT) / sc.scale AS FLOAT), 0), -127), 127) AS TINYINT) AS q
  FROM lin JOIN sc USING (model_id)
),
x AS (
  SELECT q.model_id, r.record_id, r.label, q.intercept, q.weight * (CASE WHEN NOT starts_with(q.feature, 'cat__') THEN coalesce((CASE WHEN CASE q.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END IS NULL OR isnan(CASE q.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END) THEN q.fill_number ELSE CASE q.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END END - coalesce(q.center, 0.0)) / coalesce(nullif(q.spread, 0.0), 1.0), 0.0) ELSE CASE WHEN coalesce(coalesce(CASE q.source_column WHEN 'gender' THEN r.gender WHEN 'smoking_history' THEN r.smoking_history END, q.fill_level) = q.level, false) THEN 1.0 ELSE 0.0 END END) AS wf,
         CAST(CAST(q.q AS FLOAT) * q.scale AS DOUBLE) * (CASE WHEN NOT starts_with(q.feature, 'cat__') THEN coalesce((CASE WHEN CASE q.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END IS NULL OR isnan(CASE q.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END) THEN q.fill_number ELSE CASE q.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE) WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE) WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END END - coalesce(q.center, 0.0)) / coalesce(nullif(q.spread, 0.0), 1.0), 0.0) ELSE CASE WHEN coalesce(coalesce(CASE q.source_column WHEN 'gender' THEN r.gender WHEN 'smoking_history' THEN r.smoking_history END, q.fill_level) = q.level, false) THEN 1.0 ELSE 0.0 END END) AS wq
  FROM q CROSS JOIN rec r WHERE r.label IS NOT NULL
), p AS (
  SELECT model_id, record_id, max(label) AS label,
         1.0 / (1.0 + exp(-(max(intercept) + sum(wf)))) AS pf, 1.0 / (1.0 + exp(-(max(intercept) + sum(wq)))) AS pq
  FROM x GROUP BY model_id, record_id
), l AS (
  SELECT *, CASE WHEN pf >= 0.5 THEN 1 ELSE 0 END AS lf, CASE WHEN pq >= 0.5 THEN 1 ELSE 0 END AS lq FROM p
)
SELECT CAST(model_id AS BIGINT) AS model_id, CAST(count(*) AS BIGINT) AS records,
  avg(CAST(lf = label AS DOUBLE)) AS float_accuracy, avg(CAST(lq = label AS DOUBLE)) AS int8_accuracy,
  avg(pf) AS float_mean_probability, avg(pq) AS int8_mean_probability, avg(CAST(lf = lq AS DOUBLE)) AS agreement
FROM l GROUP BY model_id
