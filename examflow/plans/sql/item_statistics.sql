WITH cur AS (
  SELECT content_item_name, content_item_id, last_modified FROM (
    SELECT lower(content_item_name) AS content_item_name, content_item_id, last_modified,
           row_number() OVER (PARTITION BY lower(content_item_name) ORDER BY last_modified DESC, content_item_id DESC) AS rn
    FROM item_versions WHERE last_modified IS NOT NULL) WHERE rn = 1),
curk AS (
  SELECT cur.content_item_name, cur.content_item_id, min(ck.canonical_answer) AS correct_answer,
         max(ck.max_points) AS max_points, max(ck.count_choices) AS count_choices, max(ck.tags) AS tags
  FROM cur JOIN ck ON ck.content_item_name = cur.content_item_name AND ck.content_item_id = cur.content_item_id
  GROUP BY 1, 2),
s AS (
  SELECT content_item_name, count(*) FILTER (WHERE item_status <> 'not-reached') AS seen,
         count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS attempted, sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS total_score,
         list_sort(list_distinct(list(item_position))) AS positions,
         min(item_submitted_timestamp) AS first_date, max(item_submitted_timestamp) AS last_date
  FROM w GROUP BY 1)
SELECT s.content_item_name, seen, attempted, total_score, total_score / nullif(attempted, 0) AS mean_score, curk.max_points,
       total_score / nullif(attempted, 0) / nullif(curk.max_points, 0) AS p_value, positions, first_date, last_date,
       curk.tags, curk.correct_answer, curk.count_choices
FROM s LEFT JOIN curk ON curk.content_item_name = s.content_item_name
