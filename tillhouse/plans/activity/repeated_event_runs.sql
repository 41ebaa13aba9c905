WITH steps AS (
    SELECT *, event_type IS DISTINCT FROM lag(event_type) OVER (ORDER BY event_id, event_type) AS starts_run
    FROM (SELECT DISTINCT event_id, event_type FROM events WHERE event_type IS NOT NULL)
)
SELECT min(event_id) AS first_event_id, event_type, max(event_id) AS last_event_id, count(*) AS run_length
FROM (SELECT *, count(*) FILTER (starts_run) OVER (ORDER BY event_id, event_type) AS run_no FROM steps)
GROUP BY run_no, event_type HAVING run_length >= 3
