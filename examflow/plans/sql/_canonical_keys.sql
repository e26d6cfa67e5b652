SELECT v.content_item_id, lower(v.content_item_name) AS content_item_name, v.correct_answer,
       v.last_modified, v.max_points, v.count_choices, ru.tags, ru.sort_choices,
       CASE WHEN ru.sort_choices > 0 THEN CANON(v.correct_answer)
            WHEN ru.tags IS NOT NULL THEN TRIMWS(v.correct_answer)
            ELSE v.correct_answer END AS canonical_answer
FROM item_versions v
LEFT JOIN (
  SELECT content_item_id, lower(content_item_name) AS content_item_name,
         string_agg(DISTINCT lower(interaction_type_tag), ',' ORDER BY lower(interaction_type_tag)) AS tags,
         count(DISTINCT lower(interaction_type_tag)) FILTER (WHERE lower(interaction_type_tag) IN ('bowtie', 'cloze-drag-drop', 'cloze-dropdown', 'cloze-dropdown-rationale', 'cloze-dropdown-table', 'drag-drop-rationale', 'hot-text', 'hot-text-table', 'matrix-multiple-select', 'multi-select', 'multiple-response-grouping', 'multiple-select', 'multiple-select-n', 'multiple-select-sata')) AS sort_choices
  FROM item_versions GROUP BY 1, 2) ru
ON ru.content_item_id = v.content_item_id AND ru.content_item_name = lower(v.content_item_name)
