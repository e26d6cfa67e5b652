WITH l AS (
  SELECT content_item_name, CAST(row_number() OVER (ORDER BY content_item_name) AS INTEGER) AS item_ordinal FROM (
    SELECT DISTINCT lower(content_item_name) AS content_item_name FROM item_versions
    WHERE starts_with(lower(content_item_name), 'cj-') OR lower(content_item_name) = 'anchor-calib-001'))
SELECT r.activity_id, r.student_id, r.item_position, r.content_item_id, r.content_item_name, r.item_status, r.raw_response,
       r.item_score, r.milliseconds_used, l.item_ordinal
FROM (SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM responses) r
JOIN l ON l.content_item_name = r.content_item_name
