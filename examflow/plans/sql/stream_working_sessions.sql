WITH e AS (
  SELECT DISTINCT ON (event_id) s.student_id, i.activity_id, i.parent_instance_id, i.item_id, i.event_timestamp
  FROM item_events i JOIN (SELECT DISTINCT activity_id, student_id FROM sittings) s USING (activity_id)
), marked AS (
  SELECT *, coalesce(event_timestamp - lag(event_timestamp) OVER w >= INTERVAL 30 MINUTE, true) AS begins
  FROM e WINDOW w AS (PARTITION BY student_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY student_id ORDER BY event_timestamp ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT student_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS events,
  count(DISTINCT activity_id) AS sittings, count(DISTINCT (parent_instance_id, item_id)) AS items
FROM numbered GROUP BY student_id, session
