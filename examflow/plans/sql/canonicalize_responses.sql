SELECT raw_response, CANON(raw_response) AS canonical, FIRSTSEEN(raw_response) AS first_seen FROM (SELECT DISTINCT raw_response FROM responses)
