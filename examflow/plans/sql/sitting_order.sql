SELECT student_id, activity_id,
       CAST(row_number() OVER (PARTITION BY student_id ORDER BY timestamp_created, activity_id) AS INTEGER) AS sitting_order
FROM (SELECT DISTINCT student_id, activity_id, timestamp_created FROM sittings)
