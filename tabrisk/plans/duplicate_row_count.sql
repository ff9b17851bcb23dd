WITH a AS (SELECT clinic_code, count(*) AS rows FROM health_records GROUP BY clinic_code),
b AS (SELECT clinic_code, sum(n - 1) AS rr FROM (SELECT record_id, clinic_code, source_file, line_no, recorded_at, loaded_at, gender, age, hypertension, heart_disease, smoking_history, bmi, HbA1c_level, blood_glucose_level, diabetes, count(*) AS n FROM health_records GROUP BY ALL) GROUP BY clinic_code),
c AS (SELECT clinic_code, sum(n - 1) AS rc FROM (SELECT clinic_code, gender, age, hypertension, heart_disease, smoking_history, bmi, HbA1c_level, blood_glucose_level, diabetes, count(*) AS n FROM health_records GROUP BY ALL) GROUP BY clinic_code)
SELECT clinic_code, CAST(rows AS BIGINT) AS rows, CAST(rr AS BIGINT) AS repeated_rows, CAST(rc AS BIGINT) AS repeated_content
FROM a JOIN b USING (clinic_code) JOIN c USING (clinic_code)
