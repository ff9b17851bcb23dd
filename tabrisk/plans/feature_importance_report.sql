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
), std AS (
  SELECT 'age' AS column_name, avg(coalesce(CAST(age AS DOUBLE), (SELECT med FROM num WHERE column_name = 'age'))) AS center, stddev_pop(coalesce(CAST(age AS DOUBLE), (SELECT med FROM num WHERE column_name = 'age'))) AS sd FROM tr
UNION ALL
  SELECT 'hypertension' AS column_name, avg(coalesce(CAST(hypertension AS DOUBLE), (SELECT med FROM num WHERE column_name = 'hypertension'))) AS center, stddev_pop(coalesce(CAST(hypertension AS DOUBLE), (SELECT med FROM num WHERE column_name = 'hypertension'))) AS sd FROM tr
UNION ALL
  SELECT 'heart_disease' AS column_name, avg(coalesce(CAST(heart_disease AS DOUBLE), (SELECT med FROM num WHERE column_name = 'heart_disease'))) AS center, stddev_pop(coalesce(CAST(heart_disease AS DOUBLE), (SELECT med FROM num WHERE column_name = 'heart_disease'))) AS sd FROM tr
UNION ALL
  SELECT 'bmi' AS column_name, avg(coalesce(CAST(bmi AS DOUBLE), (SELECT med FROM num WHERE column_name = 'bmi'))) AS center, stddev_pop(coalesce(CAST(bmi AS DOUBLE), (SELECT med FROM num WHERE column_name = 'bmi'))) AS sd FROM tr
UNION ALL
  SELECT 'HbA1c_level' AS column_name, avg(coalesce(CAST(HbA1c_level AS DOUBLE), (SELECT med FROM num WHERE column_name = 'HbA1c_level'))) AS center, stddev_pop(coalesce(CAST(HbA1c_level AS DOUBLE), (SELECT med FROM num WHERE column_name = 'HbA1c_level'))) AS sd FROM tr
UNION ALL
  SELECT 'blood_glucose_level' AS column_name, avg(coalesce(CAST(blood_glucose_level AS DOUBLE), (SELECT med FROM num WHERE column_name = 'blood_glucose_level'))) AS center, stddev_pop(coalesce(CAST(blood_glucose_level AS DOUBLE), (SELECT med FROM num WHERE column_name = 'blood_glucose_level'))) AS sd FROM tr
), lv AS (
  SELECT 'gender' AS column_name, 1 AS cpos, gender AS level, count(*) AS n FROM tr WHERE gender IS NOT NULL GROUP BY gender
  UNION ALL
  SELECT 'smoking_history', 2, smoking_history, count(*) FROM tr WHERE smoking_history IS NOT NULL GROUP BY smoking_history
), nulls AS (
  SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS nn FROM tr
  UNION ALL
  SELECT 'smoking_history', count(*) FILTER (WHERE smoking_history IS NULL) FROM tr
), mode AS (
  SELECT column_name, level AS fill_level, n AS fill_count FROM (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) AS rk FROM lv) WHERE rk = 1
), vocab AS (
  SELECT lv.*, row_number() OVER (PARTITION BY lv.column_name ORDER BY level) AS lpos,
         count(*) OVER (PARTITION BY lv.column_name) AS nlev,
         lv.n + CASE WHEN lv.level = mode.fill_level THEN nulls.nn ELSE 0 END AS filled_rows
  FROM lv JOIN mode USING (column_name) JOIN nulls USING (column_name)
), kept AS (
  SELECT column_name, cpos, level, filled_rows, CASE WHEN nlev = 2 THEN lpos - 1 ELSE lpos END AS kpos
  FROM vocab WHERE NOT (nlev = 2 AND lpos = 1)
), longf AS (
  SELECT record_id, label, 'num__age' AS feature, 1 AS position, (coalesce(CAST(age AS DOUBLE), (SELECT med FROM num WHERE column_name = 'age')) - (SELECT center FROM std WHERE column_name = 'age')) / (SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM std WHERE column_name = 'age') AS value FROM tr
UNION ALL
  SELECT record_id, label, 'num__hypertension' AS feature, 2 AS position, (coalesce(CAST(hypertension AS DOUBLE), (SELECT med FROM num WHERE column_name = 'hypertension')) - (SELECT center FROM std WHERE column_name = 'hypertension')) / (SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM std WHERE column_name = 'hypertension') AS value FROM tr
UNION ALL
  SELECT record_id, label, 'num__heart_disease' AS feature, 3 AS position, (coalesce(CAST(heart_disease AS DOUBLE), (SELECT med FROM num WHERE column_name = 'heart_disease')) - (SELECT center FROM std WHERE column_name = 'heart_disease')) / (SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM std WHERE column_name = 'heart_disease') AS value FROM tr
UNION ALL
  SELECT record_id, label, 'num__bmi' AS feature, 4 AS position, (coalesce(CAST(bmi AS DOUBLE), (SELECT med FROM num WHERE column_name = 'bmi')) - (SELECT center FROM std WHERE column_name = 'bmi')) / (SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM std WHERE column_name = 'bmi') AS value FROM tr
UNION ALL
  SELECT record_id, label, 'num__HbA1c_level' AS feature, 5 AS position, (coalesce(CAST(HbA1c_level AS DOUBLE), (SELECT med FROM num WHERE column_name = 'HbA1c_level')) - (SELECT center FROM std WHERE column_name = 'HbA1c_level')) / (SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM std WHERE column_name = 'HbA1c_level') AS value FROM tr
UNION ALL
  SELECT record_id, label, 'num__blood_glucose_level' AS feature, 6 AS position, (coalesce(CAST(blood_glucose_level AS DOUBLE), (SELECT med FROM num WHERE column_name = 'blood_glucose_level')) - (SELECT center FROM std WHERE column_name = 'blood_glucose_level')) / (SELECT CASE WHEN sd = 0 THEN 1.0 ELSE sd END FROM std WHERE column_name = 'blood_glucose_level') AS value FROM tr
UNION ALL
  SELECT tr.record_id, tr.label, 'cat__' || k.column_name || '_' || k.level AS feature,
         6 + CASE WHEN k.cpos = 1 THEN k.kpos ELSE (SELECT max(kpos) FROM kept WHERE cpos = 1) + k.kpos END AS position,
         CASE WHEN coalesce(CASE WHEN k.cpos = 1 THEN tr.gender ELSE tr.smoking_history END, m.fill_level) = k.level THEN 1.0 ELSE 0.0 END AS value
  FROM tr, kept k JOIN mode m USING (column_name)
), joint AS (
  SELECT feature, position, value, label, count(*) AS nxy FROM longf GROUP BY ALL
), marg AS (
  SELECT *, sum(nxy) OVER (PARTITION BY feature, value) AS nx, sum(nxy) OVER (PARTITION BY feature, label) AS ny,
         sum(nxy) OVER (PARTITION BY feature) AS n
  FROM joint
), mi AS (
  SELECT feature, CAST(position AS INTEGER) AS position, greatest(sum(nxy / n * ln(nxy * n / (nx * ny))), 0.0) AS mi
  FROM marg GROUP BY feature, position
), t AS (SELECT DISTINCT * FROM model_terms),
j AS (
  SELECT t.model_id, t.feature, t.position, mi.mi AS selection_score,
         CASE WHEN t.family = 'forest' THEN t.weight ELSE abs(t.weight) END AS importance
  FROM t LEFT JOIN mi ON mi.feature = t.feature
)
SELECT model_id, feature, selection_score, importance,
  CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, selection_score DESC NULLS LAST, position) AS INTEGER) AS rank
FROM j
