SELECT 'age' AS column_name, 'range' AS rule, CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND (CAST(age AS DOUBLE) < 0 OR CAST(age AS DOUBLE) > 120)) AS BIGINT) AS violations FROM health_records
UNION ALL
SELECT 'age', 'step', CAST(count(*) FILTER (WHERE age IS NOT NULL AND NOT isnan(CAST(age AS DOUBLE)) AND CAST(age AS DOUBLE) >= 0 AND CAST(age AS DOUBLE) <= 120 AND abs((CAST(age AS DOUBLE) - 0) / 1 - round((CAST(age AS DOUBLE) - 0) / 1)) > 1e-6) AS BIGINT) FROM health_records
UNION ALL
SELECT 'bmi' AS column_name, 'range' AS rule, CAST(count(*) FILTER (WHERE bmi IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)) AND (CAST(bmi AS DOUBLE) < 10 OR CAST(bmi AS DOUBLE) > 80)) AS BIGINT) AS violations FROM health_records
UNION ALL
SELECT 'bmi', 'step', CAST(count(*) FILTER (WHERE bmi IS NOT NULL AND NOT isnan(CAST(bmi AS DOUBLE)) AND CAST(bmi AS DOUBLE) >= 10 AND CAST(bmi AS DOUBLE) <= 80 AND abs((CAST(bmi AS DOUBLE) - 10) / 0.1 - round((CAST(bmi AS DOUBLE) - 10) / 0.1)) > 1e-6) AS BIGINT) FROM health_records
UNION ALL
SELECT 'HbA1c_level' AS column_name, 'range' AS rule, CAST(count(*) FILTER (WHERE HbA1c_level IS NOT NULL AND NOT isnan(CAST(HbA1c_level AS DOUBLE)) AND (CAST(HbA1c_level AS DOUBLE) < 3 OR CAST(HbA1c_level AS DOUBLE) > 12)) AS BIGINT) AS violations FROM health_records
UNION ALL
SELECT 'HbA1c_level', 'step', CAST(count(*) FILTER (WHERE HbA1c_level IS NOT NULL AND NOT isnan(CAST(HbA1c_level AS DOUBLE)) AND CAST(HbA1c_level AS DOUBLE) >= 3 AND CAST(HbA1c_level AS DOUBLE) <= 12 AND abs((CAST(HbA1c_level AS DOUBLE) - 3) / 0.1 - round((CAST(HbA1c_level AS DOUBLE) - 3) / 0.1)) > 1e-6) AS BIGINT) FROM health_records
UNION ALL
SELECT 'blood_glucose_level' AS column_name, 'range' AS rule, CAST(count(*) FILTER (WHERE blood_glucose_level IS NOT NULL AND NOT isnan(CAST(blood_glucose_level AS DOUBLE)) AND (CAST(blood_glucose_level AS DOUBLE) < 50 OR CAST(blood_glucose_level AS DOUBLE) > 400)) AS BIGINT) AS violations FROM health_records
UNION ALL
SELECT 'blood_glucose_level', 'step', CAST(count(*) FILTER (WHERE blood_glucose_level IS NOT NULL AND NOT isnan(CAST(blood_glucose_level AS DOUBLE)) AND CAST(blood_glucose_level AS DOUBLE) >= 50 AND CAST(blood_glucose_level AS DOUBLE) <= 400 AND abs((CAST(blood_glucose_level AS DOUBLE) - 50) / 1 - round((CAST(blood_glucose_level AS DOUBLE) - 50) / 1)) > 1e-6) AS BIGINT) FROM health_records
UNION ALL
SELECT 'hypertension', 'category', CAST(count(*) FILTER (WHERE hypertension IS NOT NULL AND hypertension NOT IN (0, 1)) AS BIGINT) FROM health_records
UNION ALL
SELECT 'heart_disease', 'category', CAST(count(*) FILTER (WHERE heart_disease IS NOT NULL AND heart_disease NOT IN (0, 1)) AS BIGINT) FROM health_records
UNION ALL
SELECT 'gender', 'category', CAST(count(*) FILTER (WHERE gender IS NOT NULL AND regexp_replace(gender, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') NOT IN ('Female', 'Male', 'Other')) AS BIGINT) FROM health_records
UNION ALL
SELECT 'smoking_history', 'category', CAST(count(*) FILTER (WHERE smoking_history IS NOT NULL AND regexp_replace(smoking_history, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') NOT IN ('No Info', 'never', 'former', 'current', 'not current', 'ever')) AS BIGINT) FROM health_records
