SELECT activity_id, student_id, item_position, content_item_id, content_item_name, item_status, raw_response, item_score, milliseconds_used FROM (SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM responses)
WHERE content_item_name NOT IN (
  SELECT lower(content_item_name) FROM item_versions
  WHERE interaction_type_tag IS NULL AND correct_answer IS NULL AND max_points IS NULL AND coalesce(count_choices, 0) = 0)
