WITH s AS (SELECT DISTINCT * FROM risk_scores),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id, model_version ORDER BY scored_at DESC, score_id DESC) AS rn,
         count(*) OVER (PARTITION BY record_id, model_version) AS times_scored
  FROM s
)
SELECT record_id, model_version, score_id, timezone('UTC', scored_at) AS scored_at, probability,
       CAST(times_scored AS BIGINT) AS times_scored
FROM ranked WHERE rn = 1
