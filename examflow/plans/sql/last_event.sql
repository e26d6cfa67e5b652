SELECT parent_instance_id, item_id, event_id, activity_id, event_type, event_timestamp, time_test_total,
       is_reviewed, time_review_total, time_explanation_total
FROM (SELECT *, row_number() OVER (PARTITION BY parent_instance_id, item_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM item_events)) WHERE rn = 1
