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
), pairs AS (
  SELECT model_version, probability,
         sum(label) AS pos, sum(1 - label) AS neg
  FROM e GROUP BY model_version, probability
), run AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM pairs
), auc AS (
  SELECT model_version, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
  FROM run GROUP BY model_version
)
SELECT model_version, positives, negatives, roc_auc FROM auc
