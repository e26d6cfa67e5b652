SELECT content_item_id, lower(content_item_name) AS content_item_name,
       string_agg(DISTINCT lower(interaction_type_tag), ',' ORDER BY lower(interaction_type_tag)) AS tags,
       CAST(count(DISTINCT lower(interaction_type_tag)) FILTER (WHERE lower(interaction_type_tag) IN ('bowtie', 'cloze-drag-drop', 'cloze-dropdown', 'cloze-dropdown-rationale', 'cloze-dropdown-table', 'drag-drop-rationale', 'hot-text', 'hot-text-table', 'matrix-multiple-select', 'multi-select', 'multiple-response-grouping', 'multiple-select', 'multiple-select-n', 'multiple-select-sata')) AS INTEGER) AS sort_choices
FROM item_versions GROUP BY 1, 2
