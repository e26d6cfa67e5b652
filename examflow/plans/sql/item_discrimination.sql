WITH tm AS (
  SELECT template_name, max(n) AS num_questions FROM (
    SELECT activity_id, student_id, template_name, count(DISTINCT content_item_name) AS n
    FROM w WHERE status IN ('completed', '4') GROUP BY ALL) GROUP BY 1),
r AS (
  SELECT * REPLACE (
      CASE WHEN milliseconds_used <= 5000 THEN '0' ELSE raw_response END AS raw_response,
      CASE WHEN milliseconds_used <= 5000 THEN 0.0 ELSE item_score END AS item_score)
  FROM w),
a AS (SELECT activity_id, student_id, count(*) FILTER (WHERE raw_response IS NOT NULL AND raw_response <> '0') AS att,
             sum(item_score) AS total FROM r GROUP BY 1, 2),
kept AS (
  SELECT r.content_item_name, r.item_score AS x, a.total AS t
  FROM r JOIN a USING (activity_id, student_id) JOIN tm USING (template_name)
  WHERE att / num_questions >= 0.75 AND r.item_score IS NOT NULL)
SELECT content_item_name, count(*) AS scored_rows, avg(x) AS mean_score,
       CASE WHEN var_pop(x) > 0 AND var_pop(t) > 0 THEN corr(x, t) END AS item_total_r,
       CASE WHEN var_pop(x) > 0 AND var_pop(t - x) > 0 THEN corr(x, t - x) END AS item_rest_r
FROM kept GROUP BY 1
