WITH cur AS (
  SELECT content_item_name, content_item_id, last_modified FROM (
    SELECT lower(content_item_name) AS content_item_name, content_item_id, last_modified,
           row_number() OVER (PARTITION BY lower(content_item_name) ORDER BY last_modified DESC, content_item_id DESC) AS rn
    FROM item_versions WHERE last_modified IS NOT NULL) WHERE rn = 1),
conflicting AS (
  SELECT DISTINCT content_item_name, content_item_id, canonical_answer, last_modified FROM ck
  WHERE content_item_name IN (
    SELECT content_item_name FROM (SELECT DISTINCT content_item_name, canonical_answer FROM ck)
    GROUP BY 1 HAVING count(*) > 1)),
superseded AS (
  SELECT DISTINCT c.content_item_name, c.content_item_id, c.canonical_answer FROM conflicting c
  LEFT JOIN cur ON cur.content_item_name = c.content_item_name
  WHERE cur.content_item_id IS NULL OR c.content_item_id <> cur.content_item_id)
SELECT * FROM superseded
