WITH cur AS (
  SELECT content_item_name, content_item_id, last_modified FROM (
    SELECT lower(content_item_name) AS content_item_name, content_item_id, last_modified,
           row_number() OVER (PARTITION BY lower(content_item_name) ORDER BY last_modified DESC, content_item_id DESC) AS rn
    FROM item_versions WHERE last_modified IS NOT NULL) WHERE rn = 1),
v AS (SELECT content_item_name, count(DISTINCT content_item_id) AS versions,
             count(DISTINCT coalesce(canonical_answer, '<null>')) + 0 AS keys_nn,
             count(DISTINCT canonical_answer) + max(CASE WHEN canonical_answer IS NULL THEN 1 ELSE 0 END) AS keys,
             count(DISTINCT count_choices) AS choices FROM ck GROUP BY 1)
SELECT v.content_item_name, cur.content_item_id AS current_id, versions,
       CAST(CASE WHEN keys > 1 THEN 1 ELSE 0 END AS INTEGER) AS key_changed,
       CAST(CASE WHEN versions > 1 THEN 1 ELSE 0 END AS INTEGER) AS several_versions,
       CAST(CASE WHEN choices > 1 THEN 1 ELSE 0 END AS INTEGER) AS choices_changed
FROM v LEFT JOIN cur ON cur.content_item_name = v.content_item_name
