SELECT DISTINCT * REPLACE (lower(content_item_name) AS content_item_name) FROM responses
