WITH ur AS (
  SELECT upload_id, row_no, regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS gender, regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS smoking_history,
    age, hypertension, heart_disease, bmi, HbA1c_level, blood_glucose_level
  FROM upload_rows
), terms AS (
  SELECT DISTINCT *, max(abs(CAST(weight AS FLOAT))) OVER (PARTITION BY model_id) AS largest FROM model_terms WHERE family = 'logistic'
), coded AS (
  SELECT *, CASE WHEN largest > 0 THEN CAST(largest / CAST(127 AS FLOAT) AS FLOAT) ELSE CAST(1 AS FLOAT) END AS scale FROM terms
), weights AS (
  SELECT *, CAST(CAST(round_even(CAST(CAST(weight AS FLOAT) / scale AS FLOAT), 0) AS FLOAT) * scale AS DOUBLE) AS w FROM coded
), inputs AS (
  SELECT t.model_id, t.intercept, t.w, t.feature, t.level, t.center, t.spread, r.upload_id, r.row_no,
    coalesce(CASE t.source_column WHEN 'gender' THEN r.gender WHEN 'smoking_history' THEN r.smoking_history END, t.fill_level) AS word,
    coalesce(CASE WHEN isnan(v) THEN NULL ELSE v END, t.fill_number) AS number
  FROM ur r CROSS JOIN weights t, LATERAL (SELECT CASE t.source_column WHEN 'age' THEN CAST(r.age AS DOUBLE) WHEN 'hypertension' THEN CAST(r.hypertension AS DOUBLE)
    WHEN 'heart_disease' THEN CAST(r.heart_disease AS DOUBLE) WHEN 'bmi' THEN CAST(r.bmi AS DOUBLE) WHEN 'HbA1c_level' THEN CAST(r.HbA1c_level AS DOUBLE)
    WHEN 'blood_glucose_level' THEN CAST(r.blood_glucose_level AS DOUBLE) END AS v)
), x AS (
  SELECT model_id, upload_id, row_no, intercept, w * CASE WHEN starts_with(feature, 'cat__') THEN CAST(coalesce(word = level, false) AS DOUBLE) ELSE (number - center) / spread END AS wx
  FROM inputs
), p AS (
  SELECT model_id, upload_id, row_no, CASE WHEN count(*) = count(wx) THEN 1.0 / (1.0 + exp(-(max(intercept) + sum(wx)))) END AS p
  FROM x GROUP BY model_id, upload_id, row_no
)
SELECT CAST(model_id AS BIGINT) AS model_id, upload_id, row_no AS sample_no,
  CASE WHEN p >= 0.7 THEN 'high' WHEN p >= 0.5 THEN 'watch' WHEN p IS NOT NULL THEN 'low' END AS risk_tier, p AS probability
FROM p
