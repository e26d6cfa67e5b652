SELECT DISTINCT * FROM responses
WHERE student_id IS NOT NULL AND activity_id IS NOT NULL AND item_section_position IS NOT NULL AND raw_response IS NOT NULL
