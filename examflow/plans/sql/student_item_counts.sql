SELECT student_id, count(DISTINCT template_name) AS forms, count(*) AS "rows",
       count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS attempted, sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS score,
       min(timestamp_created) AS first_created, max(timestamp_created) AS last_created,
       sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) / count(*) AS score_per_row,
       sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) / nullif(count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) AS score_per_attempt
FROM w GROUP BY student_id
