WITH dated AS (
  SELECT content_item_name AS item, content_item_id AS id, last_modified, min(canonical_answer) AS answer
  FROM ck WHERE last_modified IS NOT NULL GROUP BY ALL
), in_force AS (
  SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY item, last_modified ORDER BY id DESC) = 1
)
SELECT w.activity_id, w.student_id, w.item_position, w.content_item_id, w.content_item_name, w.timestamp_created,
  f.id AS in_force_id, f.last_modified AS in_force_since, f.answer AS in_force_key, w.content_item_id <> f.id AS outdated
FROM w ASOF LEFT JOIN in_force f ON w.content_item_name = f.item AND w.timestamp_created >= f.last_modified
