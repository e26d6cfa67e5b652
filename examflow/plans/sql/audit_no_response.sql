SELECT student_id, count(*) AS "rows" FROM w GROUP BY 1 HAVING NOT bool_or((raw_response IS NOT NULL AND raw_response <> '0'))
