SELECT 'level' AS kind, log_level AS label, count(*) AS entries FROM app_entries GROUP BY ALL
UNION ALL
SELECT 'error_message', coalesce(array_to_string(words, ' '), ''), count(*)
FROM app_entries WHERE log_level = 'ERROR' GROUP BY ALL
