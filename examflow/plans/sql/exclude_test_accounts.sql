WITH persons AS (
  SELECT person_id, email FROM (
    SELECT person_id, email, row_number() OVER (PARTITION BY person_id ORDER BY list_index DESC, email DESC NULLS LAST) AS rn
    FROM person_emails) WHERE rn = 1 AND email IS NOT NULL
    AND NOT ends_with(lower(TRIMWS(email)), '@qa.example.test')
    AND NOT ends_with(lower(TRIMWS(email)), '@loadgen.invalid'))
SELECT * FROM persons
