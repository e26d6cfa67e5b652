WITH cur AS (
  SELECT content_item_name, content_item_id, last_modified FROM (
    SELECT lower(content_item_name) AS content_item_name, content_item_id, last_modified,
           row_number() OVER (PARTITION BY lower(content_item_name) ORDER BY last_modified DESC, content_item_id DESC) AS rn
    FROM item_versions WHERE last_modified IS NOT NULL) WHERE rn = 1)
SELECT cur.content_item_name, cur.content_item_id, min(ck.canonical_answer) AS correct_answer,
       max(ck.max_points) AS max_points, max(ck.count_choices) AS count_choices, cur.last_modified
FROM cur JOIN ck ON ck.content_item_name = cur.content_item_name AND ck.content_item_id = cur.content_item_id
GROUP BY cur.content_item_name, cur.content_item_id, cur.last_modified
