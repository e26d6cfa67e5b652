SELECT 'milliseconds_used' AS col_a, 'milliseconds_used' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_used AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_used' AS col_a, 'item_score' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_score AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_score AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) / sqrt(regr_sxx(CAST(item_score AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(milliseconds_used AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_used' AS col_a, 'item_position' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_position AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_position AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) / sqrt(regr_sxx(CAST(item_position AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(milliseconds_used AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_used' AS col_a, 'milliseconds_review_total' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_used AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_used AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_score' AS col_a, 'milliseconds_used' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(item_score AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_used AS DOUBLE), CAST(item_score AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(item_score AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_score' AS col_a, 'item_score' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_score AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(item_score AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_score AS DOUBLE), CAST(item_score AS DOUBLE)) / sqrt(regr_sxx(CAST(item_score AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(item_score AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_score' AS col_a, 'item_position' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_position AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(item_score AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_position AS DOUBLE), CAST(item_score AS DOUBLE)) / sqrt(regr_sxx(CAST(item_position AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(item_score AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_score' AS col_a, 'milliseconds_review_total' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(item_score AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_review_total AS DOUBLE), CAST(item_score AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(item_score AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(item_score AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_position' AS col_a, 'milliseconds_used' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(item_position AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_used AS DOUBLE), CAST(item_position AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(item_position AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_position' AS col_a, 'item_score' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_score AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(item_position AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_score AS DOUBLE), CAST(item_position AS DOUBLE)) / sqrt(regr_sxx(CAST(item_score AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(item_position AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_position' AS col_a, 'item_position' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_position AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(item_position AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_position AS DOUBLE), CAST(item_position AS DOUBLE)) / sqrt(regr_sxx(CAST(item_position AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(item_position AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'item_position' AS col_a, 'milliseconds_review_total' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(item_position AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_review_total AS DOUBLE), CAST(item_position AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(item_position AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(item_position AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_review_total' AS col_a, 'milliseconds_used' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(milliseconds_used AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_review_total' AS col_a, 'item_score' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_score AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_score AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) / sqrt(regr_sxx(CAST(item_score AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(item_score AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_review_total' AS col_a, 'item_position' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(item_position AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) > 0
  THEN regr_sxy(CAST(item_position AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) / sqrt(regr_sxx(CAST(item_position AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(item_position AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE))) END FROM responses ) AS corr
UNION ALL
SELECT 'milliseconds_review_total' AS col_a, 'milliseconds_review_total' AS col_b, (SELECT CASE WHEN regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) > 0
  THEN regr_sxy(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) / sqrt(regr_sxx(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE)) * regr_syy(CAST(milliseconds_review_total AS DOUBLE), CAST(milliseconds_review_total AS DOUBLE))) END FROM responses ) AS corr
