WITH s AS (
  SELECT DISTINCT score_id, model_version, scored_at, probability FROM risk_scores
  WHERE probability IS NOT NULL AND NOT isnan(probability)
), c AS (
  SELECT model_version, CAST(date_trunc('month', timezone('UTC', scored_at)) AS DATE) AS month,
         CAST(least(greatest(floor(probability * 10), 0), 9) AS INTEGER) AS bin, count(*) AS n
  FROM s GROUP BY ALL
), ov AS (
  SELECT model_version, bin, sum(n) AS nb FROM c GROUP BY ALL
), ov2 AS (
  SELECT *, nb / sum(nb) OVER (PARTITION BY model_version) AS e FROM ov
), months AS (SELECT DISTINCT model_version, month FROM c),
g AS (
  SELECT m.model_version, m.month, o.bin, o.e, coalesce(c.n, 0) AS n
  FROM months m JOIN ov2 o USING (model_version) LEFT JOIN c USING (model_version, month, bin)
), sh AS (
  SELECT *, n / sum(n) OVER (PARTITION BY model_version, month) AS a FROM g
)
SELECT model_version, month, CAST(sum(n) AS BIGINT) AS scores,
  sum((greatest(a, 1e-6) - greatest(e, 1e-6)) * ln(greatest(a, 1e-6) / greatest(e, 1e-6))) AS psi
FROM sh GROUP BY model_version, month
