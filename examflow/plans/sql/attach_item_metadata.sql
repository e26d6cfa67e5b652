WITH m AS (
  SELECT DISTINCT content_item_id, lower(content_item_name) AS content_item_name, lower(interaction_type_tag) AS interaction_type_tag, count_choices
  FROM item_versions WHERE interaction_type_tag IS NOT NULL
    AND lower(interaction_type_tag) IN ('multiple-choice', 'bowtie', 'multiple-select-sata'))
SELECT r.activity_id, r.student_id, r.item_position, r.content_item_id, r.content_item_name, r.item_status, r.raw_response,
       r.item_score, r.milliseconds_used, m.interaction_type_tag, m.count_choices
FROM (SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM responses) r
JOIN m ON m.content_item_id = r.content_item_id AND m.content_item_name = r.content_item_name
