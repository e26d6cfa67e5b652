SELECT DISTINCT content_item_id, content_item_name, correct_answer, canonical_answer FROM ck
