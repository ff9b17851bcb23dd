SELECT diabetes AS raw_value, regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS trimmed,
  CAST(CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS INTEGER) AS encoded, CAST(count(*) AS BIGINT) AS rows
FROM health_records GROUP BY diabetes
