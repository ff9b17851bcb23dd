SELECT 'gender' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS missing, count(*) FILTER (WHERE gender IS NULL) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (age IS NULL OR isnan(age))) AS BIGINT) AS missing, count(*) FILTER (WHERE (age IS NULL OR isnan(age))) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'hypertension' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE hypertension IS NULL) AS BIGINT) AS missing, count(*) FILTER (WHERE hypertension IS NULL) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'heart_disease' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE heart_disease IS NULL) AS BIGINT) AS missing, count(*) FILTER (WHERE heart_disease IS NULL) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'smoking_history' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE smoking_history IS NULL) AS BIGINT) AS missing, count(*) FILTER (WHERE smoking_history IS NULL) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'bmi' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (bmi IS NULL OR isnan(bmi))) AS BIGINT) AS missing, count(*) FILTER (WHERE (bmi IS NULL OR isnan(bmi))) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'HbA1c_level' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE (HbA1c_level IS NULL OR isnan(HbA1c_level))) AS BIGINT) AS missing, count(*) FILTER (WHERE (HbA1c_level IS NULL OR isnan(HbA1c_level))) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'blood_glucose_level' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE blood_glucose_level IS NULL) AS BIGINT) AS missing, count(*) FILTER (WHERE blood_glucose_level IS NULL) / count(*) AS missing_share FROM health_records
UNION ALL
SELECT 'diabetes' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE diabetes IS NULL) AS BIGINT) AS missing, count(*) FILTER (WHERE diabetes IS NULL) / count(*) AS missing_share FROM health_records
