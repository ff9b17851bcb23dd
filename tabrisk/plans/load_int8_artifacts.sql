WITH terms AS (SELECT DISTINCT * FROM model_terms), nt AS (SELECT model_id, count(*) AS n_terms FROM terms GROUP BY model_id),
chk AS (
  SELECT a.*, coalesce(a.format = 'risk_logistic_int8_v1', false) AS valid, len(a.weights_int8) AS n_weights,
         coalesce(nt.n_terms, 0) AS n_terms
  FROM int8_artifacts a LEFT JOIN nt USING (model_id)
)
SELECT artifact_id, format, valid, CAST(n_weights AS INTEGER) AS n_weights, CAST(n_terms AS BIGINT) AS n_terms,
  (valid AND n_weights = n_terms AND n_terms > 0) AS usable,
  CASE WHEN NOT valid THEN 'unknown format tag: ' || coalesce(format, 'NULL')
       WHEN n_terms = 0 THEN 'no model terms for the artifact''s model'
       WHEN n_weights <> n_terms THEN 'weight count ' || n_weights || ' differs from term count ' || n_terms END AS reason
FROM chk
