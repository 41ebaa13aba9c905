WITH RECURSIVE reaches AS (
    SELECT emp_id, emp_id AS above FROM employees
    UNION
    SELECT r.emp_id, m.emp_id
    FROM reaches r JOIN employees e ON e.emp_id = r.above JOIN employees m ON m.emp_id = e.manager_id
), ends AS (
    SELECT emp_id AS above, CASE WHEN manager_id IS NULL THEN 'top' ELSE 'broken' END AS kind
    FROM employees e WHERE NOT EXISTS (SELECT 1 FROM employees m WHERE m.emp_id = e.manager_id)
)
SELECT emp_id, coalesce(max(kind), 'loop') AS chain_status, max(ends.above) AS top_emp_id,
       CASE WHEN chain_status <> 'loop' THEN (count(*) - 1)::INT END AS depth,
       (SELECT count(*) - 1 FROM reaches b WHERE b.above = r.emp_id) AS all_reports
FROM reaches r LEFT JOIN ends USING (above) GROUP BY emp_id
