WITH days AS (
    SELECT user_id, ts::DATE AS day,
           CASE WHEN count(*) FILTER (event_type = 'error') > 0 THEN 'failed' ELSE 'succeeded' END
               AS period_state
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, day
), steps AS (
    SELECT *, lag(day) OVER (PARTITION BY user_id, period_state ORDER BY day) IS DISTINCT FROM day - 1
                  AS starts_period
    FROM days
)
SELECT user_id, min(day) AS start_date, max(day) AS end_date, period_state, count(*)::INT AS day_count
FROM (SELECT *, count(*) FILTER (starts_period) OVER (PARTITION BY user_id ORDER BY day) AS period_no
      FROM steps)
GROUP BY user_id, period_no, period_state
