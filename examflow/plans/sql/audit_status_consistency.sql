WITH silent AS (SELECT student_id FROM w GROUP BY 1 HAVING NOT bool_or((raw_response IS NOT NULL AND raw_response <> '0'))),
w2 AS (SELECT * FROM w WHERE student_id NOT IN (SELECT student_id FROM silent)),
x AS (SELECT activity_id, student_id, item_position, content_item_id, content_item_name, item_status, raw_response, item_score, milliseconds_used, CASE
   WHEN item_status = 'responded' THEN CASE WHEN raw_response IS NULL THEN 'responded_null_response'
        WHEN item_score IS NULL THEN 'responded_null_score' WHEN raw_response = '0' THEN 'responded_not_attempted' END
   WHEN item_status = 'not-reached' THEN CASE WHEN raw_response IS NOT NULL THEN 'not_reached_with_response'
        WHEN item_score IS NOT NULL THEN 'not_reached_with_score' END
   WHEN item_status = 'omitted' THEN CASE WHEN (raw_response IS NOT NULL AND raw_response <> '0') THEN 'omitted_with_response' WHEN item_score = 1 THEN 'omitted_scored' END
   END AS violation FROM w2)
SELECT * FROM x WHERE violation IS NOT NULL
