WITH s AS (
  SELECT DISTINCT score_id, record_id, model_version, probability FROM risk_scores
  WHERE probability IS NOT NULL AND NOT isnan(probability)
), r AS (SELECT DISTINCT record_id, clinic_code FROM health_records),
c AS (
  SELECT model_version, clinic_code, CAST(least(greatest(floor(probability * 10), 0), 9) AS INTEGER) AS bin, count(*) AS n
  FROM s JOIN r USING (record_id) GROUP BY ALL
), ov AS (
  SELECT model_version, bin, sum(n) AS nb FROM c GROUP BY ALL
), ov2 AS (
  SELECT *, nb / sum(nb) OVER (PARTITION BY model_version) AS e FROM ov
), pairs AS (SELECT DISTINCT model_version, clinic_code FROM c),
g AS (
  SELECT p.model_version, p.clinic_code, o.bin, o.e, coalesce(c.n, 0) AS n
  FROM pairs p JOIN ov2 o USING (model_version) LEFT JOIN c USING (model_version, clinic_code, bin)
), sh AS (
  SELECT *, n / sum(n) OVER (PARTITION BY model_version, clinic_code) AS a FROM g
)
SELECT clinic_code, model_version, CAST(sum(n) AS BIGINT) AS scores,
  sum((greatest(a, 1e-6) - greatest(e, 1e-6)) * ln(greatest(a, 1e-6) / greatest(e, 1e-6))) AS psi
FROM sh GROUP BY clinic_code, model_version
