WITH r AS (
  SELECT DISTINCT content_item_id, content_item_name, CANON(raw_response) AS response, item_submitted_timestamp
  FROM (SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM responses)
  WHERE item_score = 1 AND item_submitted_timestamp IS NOT NULL AND raw_response IS NOT NULL
    AND raw_response <> '0' AND TRIMWS(raw_response) <> ''),
per_response AS (SELECT content_item_id, content_item_name, response, max(item_submitted_timestamp) AS last_seen FROM r GROUP BY ALL),
per_version AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY content_item_id, content_item_name ORDER BY last_seen DESC, response DESC) AS rn
  FROM per_response) WHERE rn = 1),
per_name AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY content_item_name ORDER BY last_seen DESC, content_item_id DESC) AS rn2
  FROM per_version) WHERE rn2 = 1)
SELECT content_item_name, content_item_id, response AS inferred_key, last_seen FROM per_name
