WITH fs AS (SELECT template_name, max(num_questions) AS num_questions FROM form_specs GROUP BY 1),
s AS (
  SELECT activity_id, student_id, template_name, coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) AS raw_score,
         count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS attempted, count(*) FILTER (WHERE item_status = 'omitted') AS omitted
  FROM w GROUP BY ALL)
SELECT activity_id, student_id, raw_score, attempted, omitted, raw_score / nullif(attempted, 0) AS p_plus,
       fs.num_questions, raw_score / nullif(fs.num_questions, 0) AS p_total, attempted / nullif(fs.num_questions, 0) AS attempted_share
FROM s LEFT JOIN fs ON fs.template_name = s.template_name
