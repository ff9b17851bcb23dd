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
)
SELECT column_name, fill_level, CAST(fill_count AS BIGINT) AS fill_count, CAST(nn AS BIGINT) AS filled FROM mode JOIN nulls USING (column_name)
