WITH t AS (
  SELECT DISTINCT record_id, diabetes, date_trunc('month', loaded_at)::DATE AS load_month,
         regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS label
  FROM health_records
)
SELECT CASE WHEN diabetes IS NULL THEN 'missing_label' ELSE 'unknown_label' END AS reason, load_month,
       count(DISTINCT record_id) AS records
FROM t
WHERE diabetes IS NULL OR label NOT IN ('1', 'Positive', '0', 'Negative')
GROUP BY 1, 2
