SELECT raw_response,
       CASE WHEN regexp_full_match(raw_response, '[0-9]+') THEN TRY_CAST(raw_response AS BIGINT) END AS as_integer,
       CASE WHEN regexp_full_match(raw_response, '[0-9]+') AND TRY_CAST(raw_response AS BIGINT) IS NOT NULL THEN NULL ELSE raw_response END AS residual_text
FROM (SELECT DISTINCT raw_response FROM responses WHERE raw_response IS NOT NULL)
