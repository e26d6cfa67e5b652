SELECT parent_instance_id, item_id, event_id, activity_id, section_id, event_timestamp, choice_native_position,
       item_scored_response, item_score, time_test_total
FROM (SELECT *, row_number() OVER (PARTITION BY parent_instance_id, item_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM item_events WHERE event_type = 'interact' AND is_submitted = 1)) WHERE rn = 1
