WITH a AS (SELECT DISTINCT content_item_id, lower(content_item_name) AS n FROM responses WHERE content_item_id IS NOT NULL AND content_item_name IS NOT NULL),
b AS (SELECT DISTINCT content_item_id, lower(content_item_name) AS n FROM item_versions WHERE content_item_id IS NOT NULL AND content_item_name IS NOT NULL)
SELECT content_item_id, n AS content_item_name, 'responses_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT content_item_id, n, 'content_only' FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
