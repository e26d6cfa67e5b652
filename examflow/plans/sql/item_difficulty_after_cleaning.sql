WITH tm AS (
  SELECT template_name, max(n) AS num_questions FROM (
    SELECT activity_id, student_id, template_name, count(DISTINCT content_item_name) AS n
    FROM w WHERE status IN ('completed', '4') GROUP BY ALL) GROUP BY 1),
r AS (
  SELECT * REPLACE (
      CASE WHEN milliseconds_used <= 5000 THEN 'omitted' ELSE item_status END AS item_status,
      CASE WHEN milliseconds_used <= 5000 THEN '0' ELSE raw_response END AS raw_response,
      CASE WHEN milliseconds_used <= 5000 THEN 0.0 ELSE item_score END AS item_score)
  FROM w),
a AS (SELECT activity_id, student_id, count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS att FROM r GROUP BY 1, 2),
kept AS (SELECT r.* FROM r JOIN a USING (activity_id, student_id) JOIN tm USING (template_name) WHERE att / num_questions >= 0.75),
cur AS (
  SELECT content_item_name, content_item_id, last_modified FROM (
    SELECT lower(content_item_name) AS content_item_name, content_item_id, last_modified,
           row_number() OVER (PARTITION BY lower(content_item_name) ORDER BY last_modified DESC, content_item_id DESC) AS rn
    FROM item_versions WHERE last_modified IS NOT NULL) WHERE rn = 1),
curk AS (
  SELECT cur.content_item_name, max(ck.max_points) AS max_points
  FROM cur JOIN ck ON ck.content_item_name = cur.content_item_name AND ck.content_item_id = cur.content_item_id GROUP BY 1),
s AS (
  SELECT content_item_name, count(*) FILTER (WHERE item_status <> 'not-reached') AS seen,
         count(*) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS attempted, sum(item_score) FILTER (WHERE (raw_response IS NOT NULL AND raw_response <> '0')) AS total_score
  FROM kept GROUP BY 1)
SELECT s.content_item_name, seen, attempted, total_score, total_score / nullif(attempted, 0) AS mean_score, curk.max_points,
       total_score / nullif(attempted, 0) / nullif(curk.max_points, 0) AS p_value
FROM s LEFT JOIN curk ON curk.content_item_name = s.content_item_name
