WITH s AS (
  SELECT activity_id, student_id, template_name, count(DISTINCT content_item_name) AS n
  FROM w WHERE status IN ('completed', '4') GROUP BY ALL)
SELECT template_name, min(n) AS min_items, median(n) AS median_items, max(n) AS max_items, count(*) AS sittings,
       max(n) AS num_questions, 0.75 AS response_threshold, CAST(NULL AS INTEGER) AS minutes_allowed
FROM s GROUP BY 1
