SELECT r.*, s.enrollment_id, s.template_id, s.template_name, s.sequence_title, s.sequence_type,
       s.timestamp_created, s.timestamp_completed, s.tutor_mode, s.status
FROM (SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM responses) r
JOIN (SELECT DISTINCT * FROM sittings) s ON s.activity_id = r.activity_id AND s.student_id = r.student_id
