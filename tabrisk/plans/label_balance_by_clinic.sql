WITH r AS (
  SELECT DISTINCT record_id, clinic_code, CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS label FROM health_records
)
SELECT clinic_code, CAST(count(*) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS positives,
  CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS negatives,
  CAST(count(*) FILTER (WHERE label IS NULL) AS BIGINT) AS unusable,
  CASE WHEN count(label) > 0 THEN count(*) FILTER (WHERE label = 1) / count(label) END AS positive_rate
FROM r GROUP BY clinic_code
