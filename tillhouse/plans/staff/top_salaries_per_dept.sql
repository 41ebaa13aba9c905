WITH ranked AS (
    SELECT emp_id, dept, emp_name, salary::DOUBLE AS salary,
           (dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC))::INT AS salary_rank
    FROM employees WHERE salary IS NOT NULL
)
SELECT *, max(salary) FILTER (salary_rank = 2) OVER (PARTITION BY dept) AS second_highest
FROM ranked WHERE salary_rank <= 3
