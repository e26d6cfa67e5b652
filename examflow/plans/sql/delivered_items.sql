WITH d AS (
  SELECT DISTINCT s.student_id, e.activity_id, e.section_id, ss.section_title, e.parent_instance_id, e.item_id,
         lower(e.item_name) AS item_name, e.position, e.scorable
  FROM item_events e
  JOIN section_starts ss ON ss.activity_id = e.activity_id AND ss.section_id = e.section_id AND ss.section_title IS NOT NULL
  JOIN (SELECT DISTINCT activity_id, student_id FROM sittings) s ON s.activity_id = e.activity_id
  WHERE e.event_type = 'add_content'
    AND e.activity_id IN (SELECT activity_id FROM sitting_events WHERE event_type = 'start'))
SELECT * FROM d
