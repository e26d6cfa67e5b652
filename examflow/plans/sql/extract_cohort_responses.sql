WITH persons AS (
  SELECT person_id, email FROM (
    SELECT person_id, email, row_number() OVER (PARTITION BY person_id ORDER BY list_index DESC, email DESC NULLS LAST) AS rn
    FROM person_emails) WHERE rn = 1 AND email IS NOT NULL
    AND NOT ends_with(lower(TRIMWS(email)), '@qa.example.test')
    AND NOT ends_with(lower(TRIMWS(email)), '@loadgen.invalid')),
cohort AS (
  SELECT DISTINCT source_system, history_db_id, student_id, activity_id FROM sittings
  WHERE CAST(timestamp_completed AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-08-31'
    AND starts_with(template_name, 'RN-') AND source_system = 'delivery' AND tutor_mode IS NOT TRUE
    AND NOT coalesce(sequence_type IN ('qbank', 'adaptive-qbank', 'test.qbank'), false)
    AND enrollment_id IN (
      SELECT p.enrollment_id FROM purchases p
      JOIN products pr ON pr.product_id = p.product_id
      JOIN programs pg ON pg.program_id = pr.program_id AND pg.short_name = 'RN-PREP'
      WHERE p.person_id IN (SELECT person_id FROM persons))),
d AS (
  SELECT DISTINCT s.student_id, e.activity_id, e.section_id, ss.section_title, e.parent_instance_id, e.item_id,
         lower(e.item_name) AS item_name, e.position, e.scorable
  FROM item_events e
  JOIN section_starts ss ON ss.activity_id = e.activity_id AND ss.section_id = e.section_id AND ss.section_title IS NOT NULL
  JOIN (SELECT DISTINCT activity_id, student_id FROM sittings) s ON s.activity_id = e.activity_id
  WHERE e.event_type = 'add_content'
    AND e.activity_id IN (SELECT activity_id FROM sitting_events WHERE event_type = 'start')),
sub AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_instance_id, item_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
        FROM item_events WHERE event_type = 'interact' AND is_submitted = 1) WHERE rn = 1),
fin AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY parent_instance_id, item_id ORDER BY event_timestamp DESC, event_id DESC) AS rn
        FROM item_events) WHERE rn = 1),
it AS (SELECT content_item_id, min(lower(interaction_type_tag)) AS interaction_type FROM item_versions WHERE content_item_type = 'question' GROUP BY 1),
ft AS (SELECT DISTINCT item_id, '1' AS field_test FROM item_tag_links WHERE tag_name = 'fieldtest'),
x AS (
  SELECT d.*, sub.time_test_total AS s_ms, sub.item_id IS NOT NULL AS submitted, sub.item_scored_response, sub.choice_native_position,
         sub.item_score, sub.event_timestamp AS s_ts, fin.time_test_total AS f_ms, fin.is_reviewed, fin.time_review_total, fin.time_explanation_total
  FROM d
  LEFT JOIN sub ON sub.parent_instance_id = d.parent_instance_id AND sub.item_id = d.item_id AND sub.section_id = d.section_id
  LEFT JOIN fin ON fin.parent_instance_id = d.parent_instance_id AND fin.item_id = d.item_id AND fin.activity_id = d.activity_id),
ex AS (
  SELECT DISTINCT x.student_id, x.activity_id, x.position AS item_position, x.section_title, x.item_id AS content_item_id,
         x.item_name AS content_item_name, it.interaction_type, coalesce(s_ms, f_ms) AS milliseconds_used, x.scorable AS is_scored,
         x.item_scored_response AS scored_response, x.choice_native_position AS raw_response,
         CASE WHEN submitted THEN 'responded' WHEN coalesce(s_ms, f_ms) > 100 THEN 'omitted' ELSE 'not-reached' END AS item_status,
         ft.field_test, x.item_score, date_trunc('second', s_ts) AS item_submitted_timestamp, x.is_reviewed,
         x.time_review_total AS milliseconds_review_total, x.time_explanation_total AS milliseconds_review_explanation
  FROM x LEFT JOIN it ON it.content_item_id = x.item_id LEFT JOIN ft ON ft.item_id = x.item_id)
SELECT c.source_system, c.history_db_id, ex.* FROM ex JOIN cohort c ON c.activity_id = ex.activity_id AND c.student_id = ex.student_id
