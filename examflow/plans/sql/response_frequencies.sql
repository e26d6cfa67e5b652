WITH silent AS (SELECT student_id FROM w GROUP BY 1 HAVING NOT bool_or((raw_response IS NOT NULL AND raw_response <> '0'))),
w2 AS (SELECT * FROM w WHERE student_id NOT IN (SELECT student_id FROM silent))
SELECT content_item_name, CASE WHEN item_status = 'not-reached' THEN 'not-reached' WHEN item_status IS NULL OR item_status = 'omitted' THEN 'omitted' ELSE coalesce(CANON(raw_response), 'null') END AS bucket, count(*) AS n FROM w2 GROUP BY 1, 2
