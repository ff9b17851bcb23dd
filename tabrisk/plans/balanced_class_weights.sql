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
), c AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
q AS (SELECT label, n, floor(0.2 * n + 0.5) AS t FROM c),
q2 AS (SELECT label, n - t - floor(0.25 * (n - t) + 0.5) AS m FROM q)
SELECT CAST(label AS INTEGER) AS label, CAST(m AS BIGINT) AS rows, (SELECT sum(m) FROM q2) / (2.0 * m) AS weight FROM q2
