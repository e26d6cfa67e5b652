WITH x AS (SELECT *, coalesce(milliseconds_used > 600000, false) AS hit FROM w)
SELECT activity_id, student_id, item_position, content_item_id, content_item_name,
       CASE WHEN hit THEN 'omitted' ELSE item_status END AS item_status,
       CASE WHEN hit THEN '0' ELSE raw_response END AS raw_response,
       CASE WHEN hit THEN 0.0 ELSE item_score END AS item_score,
       milliseconds_used,
       CASE WHEN hit THEN false ELSE (raw_response IS NOT NULL AND raw_response <> '0') END AS attempted,
       raw_response AS original_response, item_score AS original_score
FROM x
