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
), w AS (
  SELECT model_version, score_id, record_id, probability, label,
         row_number() OVER (PARTITION BY model_version ORDER BY abs(probability - 0.5), score_id) AS review_rank
  FROM e WHERE predicted <> label
)
SELECT model_version, CAST(review_rank AS INTEGER) AS review_rank, score_id, record_id, probability,
       CAST(label AS INTEGER) AS label
FROM w WHERE review_rank <= 50
