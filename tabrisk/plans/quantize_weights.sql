WITH terms AS (SELECT DISTINCT * FROM model_terms), lin AS (SELECT * FROM terms WHERE family = 'logistic'),
sc AS (
  SELECT model_id, CASE WHEN max(abs(CAST(weight AS FLOAT))) > 0 THEN CAST(max(abs(CAST(weight AS FLOAT))) / CAST(127 AS FLOAT) AS FLOAT)
                        ELSE CAST(1 AS FLOAT) END AS scale
  FROM lin GROUP BY model_id
), q AS (
  SELECT lin.*, sc.scale,
    CAST(least(greatest(round_even(CAST(CAST(weight AS FLOAT) / sc.scale AS FLOAT), 0), -127), 127) AS TINYINT) AS q
  FROM lin JOIN sc USING (model_id)
)
SELECT CAST(model_id AS BIGINT) AS model_id, position, feature, q AS weight_int8, CAST(scale AS DOUBLE) AS weight_scale, intercept FROM q
