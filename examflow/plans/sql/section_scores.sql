SELECT activity_id, student_id, section_title, count(*) AS "rows",
       count(*) FILTER (WHERE item_status = 'omitted') AS omitted, count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS attempted,
       count(*) FILTER (WHERE is_scored = 1) AS scored,
       coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) AS raw_score,
       count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) / count(*) AS attempted_share,
       coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) / count(*) AS p_total,
       coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) / nullif(count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) AS p_plus
FROM w GROUP BY activity_id, student_id, section_title
