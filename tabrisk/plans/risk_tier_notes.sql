SELECT score_id,
  CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
       WHEN probability >= 0.7 THEN 'high' WHEN probability >= 0.5 THEN 'watch' ELSE 'low' END AS risk_tier,
  CASE WHEN isnan(probability) THEN NULL ELSE round_even(probability, 4) END AS positive_probability,
  CASE WHEN probability IS NULL OR isnan(probability) THEN NULL
       WHEN probability >= 0.7 THEN 'High estimated risk: refer for a confirmatory diabetes test soon.'
       WHEN probability >= 0.5 THEN 'Elevated estimated risk: repeat screening and review lifestyle factors.'
       ELSE 'Low estimated risk: continue routine screening.' END AS note
FROM risk_scores
