WITH cohorts AS (
  SELECT DISTINCT p.enrollment_id, 'free_trial' AS cohort FROM purchases p JOIN products pr ON pr.product_id = p.product_id
  WHERE lower(TRIMWS(pr.product_subtype)) = 'free trial'
  UNION
  SELECT DISTINCT p.enrollment_id, 'companion' FROM purchases p JOIN products pr ON pr.product_id = p.product_id
  WHERE lower(TRIMWS(pr.product_subtype)) = 'online companion'
  UNION
  SELECT DISTINCT enrollment_id, 'repeat' FROM purchases WHERE transaction_code IN (404, 405, 406))
SELECT activity_id, student_id, item_position, content_item_id, content_item_name, item_status, raw_response, item_score, milliseconds_used FROM w WHERE enrollment_id IS NULL OR enrollment_id NOT IN (SELECT enrollment_id FROM cohorts)
