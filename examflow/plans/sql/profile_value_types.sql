SELECT 'source_system' AS column_name, count(*) FILTER (WHERE source_system IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(source_system, '[0-9]+')) AS numeric, count(*) FILTER (WHERE source_system IS NOT NULL AND NOT regexp_full_match(source_system, '[0-9]+')) AS text FROM responses
UNION ALL
SELECT 'section_title' AS column_name, count(*) FILTER (WHERE section_title IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(section_title, '[0-9]+')) AS numeric, count(*) FILTER (WHERE section_title IS NOT NULL AND NOT regexp_full_match(section_title, '[0-9]+')) AS text FROM responses
UNION ALL
SELECT 'content_item_name' AS column_name, count(*) FILTER (WHERE content_item_name IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(content_item_name, '[0-9]+')) AS numeric, count(*) FILTER (WHERE content_item_name IS NOT NULL AND NOT regexp_full_match(content_item_name, '[0-9]+')) AS text FROM responses
UNION ALL
SELECT 'interaction_type' AS column_name, count(*) FILTER (WHERE interaction_type IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(interaction_type, '[0-9]+')) AS numeric, count(*) FILTER (WHERE interaction_type IS NOT NULL AND NOT regexp_full_match(interaction_type, '[0-9]+')) AS text FROM responses
UNION ALL
SELECT 'raw_response' AS column_name, count(*) FILTER (WHERE raw_response IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(raw_response, '[0-9]+')) AS numeric, count(*) FILTER (WHERE raw_response IS NOT NULL AND NOT regexp_full_match(raw_response, '[0-9]+')) AS text FROM responses
UNION ALL
SELECT 'item_status' AS column_name, count(*) FILTER (WHERE item_status IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(item_status, '[0-9]+')) AS numeric, count(*) FILTER (WHERE item_status IS NOT NULL AND NOT regexp_full_match(item_status, '[0-9]+')) AS text FROM responses
UNION ALL
SELECT 'field_test' AS column_name, count(*) FILTER (WHERE field_test IS NULL) AS nulls, count(*) FILTER (WHERE regexp_full_match(field_test, '[0-9]+')) AS numeric, count(*) FILTER (WHERE field_test IS NOT NULL AND NOT regexp_full_match(field_test, '[0-9]+')) AS text FROM responses
