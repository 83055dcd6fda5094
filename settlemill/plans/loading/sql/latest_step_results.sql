SELECT id, (row_number() OVER (ORDER BY id DESC))::INTEGER AS position, * EXCLUDE (id)
FROM step_results ORDER BY id DESC LIMIT 100
