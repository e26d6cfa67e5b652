WITH c AS (
  SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM item_versions
  WHERE content_item_id IS NOT NULL AND content_item_name IS NOT NULL),
m AS (SELECT content_item_id, lower(content_item_name) AS content_item_name, max(max_points) AS mp FROM item_versions GROUP BY 1, 2)
SELECT c.content_item_id, c.content_item_name, c.interaction_type_tag, c.count_choices, c.correct_answer, m.mp AS max_points, c.last_modified
FROM c JOIN m ON m.content_item_id = c.content_item_id AND m.content_item_name = c.content_item_name WHERE m.mp IS NOT NULL
