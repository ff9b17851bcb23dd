WITH r AS (SELECT DISTINCT record_id, clinic_code, CASE WHEN isnan(CAST(age AS DOUBLE)) THEN NULL ELSE CAST(age AS DOUBLE) END AS age, CASE WHEN isnan(CAST(hypertension AS DOUBLE)) THEN NULL ELSE CAST(hypertension AS DOUBLE) END AS hypertension, CASE WHEN isnan(CAST(heart_disease AS DOUBLE)) THEN NULL ELSE CAST(heart_disease AS DOUBLE) END AS heart_disease, CASE WHEN isnan(CAST(bmi AS DOUBLE)) THEN NULL ELSE CAST(bmi AS DOUBLE) END AS bmi, CASE WHEN isnan(CAST(HbA1c_level AS DOUBLE)) THEN NULL ELSE CAST(HbA1c_level AS DOUBLE) END AS HbA1c_level, CASE WHEN isnan(CAST(blood_glucose_level AS DOUBLE)) THEN NULL ELSE CAST(blood_glucose_level AS DOUBLE) END AS blood_glucose_level FROM health_records)
SELECT clinic_code, 'age' AS column_name, CAST(count(age) AS BIGINT) AS present, CAST(count(*) - count(age) AS BIGINT) AS missing, min(age) AS min_value, max(age) AS max_value, avg(age) AS mean_value, stddev_pop(age) AS stddev_pop, median(age) AS median_value FROM r GROUP BY clinic_code
UNION ALL
SELECT clinic_code, 'hypertension' AS column_name, CAST(count(hypertension) AS BIGINT) AS present, CAST(count(*) - count(hypertension) AS BIGINT) AS missing, min(hypertension) AS min_value, max(hypertension) AS max_value, avg(hypertension) AS mean_value, stddev_pop(hypertension) AS stddev_pop, median(hypertension) AS median_value FROM r GROUP BY clinic_code
UNION ALL
SELECT clinic_code, 'heart_disease' AS column_name, CAST(count(heart_disease) AS BIGINT) AS present, CAST(count(*) - count(heart_disease) AS BIGINT) AS missing, min(heart_disease) AS min_value, max(heart_disease) AS max_value, avg(heart_disease) AS mean_value, stddev_pop(heart_disease) AS stddev_pop, median(heart_disease) AS median_value FROM r GROUP BY clinic_code
UNION ALL
SELECT clinic_code, 'bmi' AS column_name, CAST(count(bmi) AS BIGINT) AS present, CAST(count(*) - count(bmi) AS BIGINT) AS missing, min(bmi) AS min_value, max(bmi) AS max_value, avg(bmi) AS mean_value, stddev_pop(bmi) AS stddev_pop, median(bmi) AS median_value FROM r GROUP BY clinic_code
UNION ALL
SELECT clinic_code, 'HbA1c_level' AS column_name, CAST(count(HbA1c_level) AS BIGINT) AS present, CAST(count(*) - count(HbA1c_level) AS BIGINT) AS missing, min(HbA1c_level) AS min_value, max(HbA1c_level) AS max_value, avg(HbA1c_level) AS mean_value, stddev_pop(HbA1c_level) AS stddev_pop, median(HbA1c_level) AS median_value FROM r GROUP BY clinic_code
UNION ALL
SELECT clinic_code, 'blood_glucose_level' AS column_name, CAST(count(blood_glucose_level) AS BIGINT) AS present, CAST(count(*) - count(blood_glucose_level) AS BIGINT) AS missing, min(blood_glucose_level) AS min_value, max(blood_glucose_level) AS max_value, avg(blood_glucose_level) AS mean_value, stddev_pop(blood_glucose_level) AS stddev_pop, median(blood_glucose_level) AS median_value FROM r GROUP BY clinic_code
