WITH s AS (
  SELECT DISTINCT score_id, record_id, model_version, scored_at, probability
  FROM risk_scores
  WHERE probability IS NOT NULL AND NOT isnan(probability)
), r AS (
  SELECT DISTINCT record_id, clinic_code, CASE WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('1', 'Positive') THEN 1 WHEN regexp_replace(diabetes, '^[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') IN ('0', 'Negative') THEN 0 END AS label
  FROM health_records
), e0 AS (
  SELECT s.*, r.clinic_code, r.label, CASE WHEN s.probability >= 0.5 THEN 1 ELSE 0 END AS predicted
  FROM s JOIN r USING (record_id)
  WHERE r.label IS NOT NULL
), e AS (SELECT *, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month FROM e0), pairs AS (
  SELECT model_version, month, probability,
         sum(label) AS pos, sum(1 - label) AS neg
  FROM e GROUP BY model_version, month, probability
), run AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_version, month ORDER BY probability
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM pairs
), auc AS (
  SELECT model_version, month, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS roc_auc
  FROM run GROUP BY model_version, month
), c AS (
SELECT model_version, month,
  CAST(count(*) FILTER (WHERE label = 0 AND predicted = 0) AS BIGINT) AS tn,
  CAST(count(*) FILTER (WHERE label = 0 AND predicted = 1) AS BIGINT) AS fp,
  CAST(count(*) FILTER (WHERE label = 1 AND predicted = 0) AS BIGINT) AS fn,
  CAST(count(*) FILTER (WHERE label = 1 AND predicted = 1) AS BIGINT) AS tp
FROM e GROUP BY model_version, month
)
SELECT c.model_version, c.month, CAST(tn + fp + fn + tp AS BIGINT) AS scores,
  CAST(fn + tp AS BIGINT) AS positives,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0.0) AS precision,
  coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0.0) AS recall,
  auc.roc_auc
FROM c JOIN auc USING (model_version, month)
