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
      WHERE p.person_id IN (SELECT person_id FROM persons)))
SELECT * FROM cohort
