SELECT student_id, coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) AS raw_score,
       count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS attempted, count(DISTINCT content_item_name) AS items,
       coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) / nullif(count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) AS p_plus,
       coalesce(sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')), 0) / nullif(count(DISTINCT content_item_name), 0) AS p_total
FROM w GROUP BY student_id
