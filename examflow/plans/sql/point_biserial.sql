SELECT 'milliseconds_used' AS feature, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(scored_response AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_used AS DOUBLE), CAST(scored_response AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(scored_response AS DOUBLE))) END FROM responses WHERE scored_response IN (0, 1)) AS corr
UNION ALL
SELECT 'item_position' AS feature, (SELECT CASE WHEN regr_sxx(CAST(item_position AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(scored_response AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_position AS DOUBLE), CAST(scored_response AS DOUBLE)) / sqrt(regr_sxx(CAST(item_position AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(scored_response AS DOUBLE))) END FROM responses WHERE scored_response IN (0, 1)) AS corr
UNION ALL
SELECT 'milliseconds_review_total' AS feature, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(scored_response AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_review_total AS DOUBLE), CAST(scored_response AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(scored_response AS DOUBLE))) END FROM responses WHERE scored_response IN (0, 1)) AS corr
UNION ALL
SELECT 'item_score' AS feature, (SELECT CASE WHEN regr_sxx(CAST(item_score AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(scored_response AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_score AS DOUBLE), CAST(scored_response AS DOUBLE)) / sqrt(regr_sxx(CAST(item_score AS DOUBLE), CAST(scored_response AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(scored_response AS DOUBLE))) END FROM responses WHERE scored_response IN (0, 1)) AS corr
