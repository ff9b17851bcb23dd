WITH s AS (
  SELECT DISTINCT score_id, record_id, model_version, scored_at, probability
  FROM risk_scores
  WHERE probability IS NOT NULL AND NOT isnan(probability)
), r AS (
  SELECT DISTINCT record_id, clinic_code, CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS label
  FROM health_records
), e AS (
  SELECT s.*, r.clinic_code, r.label, CASE WHEN s.probability >= 0.5 THEN 1 ELSE 0 END AS predicted
  FROM s JOIN r USING (record_id)
  WHERE r.label IS NOT NULL
), c AS (
SELECT model_version,
  CAST(count(*) FILTER (WHERE label = 0 AND predicted = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE label = 0 AND predicted = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND predicted = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 1 AND predicted = 1) AS BIGINT) AS tp
FROM e GROUP BY model_version
)
SELECT model_version, CAST(tn + fp + fn + tp AS BIGINT) AS n,
  coalesce(CAST(tp + tn AS DOUBLE) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
  coalesce(CAST(2 * tp AS DOUBLE) / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c
