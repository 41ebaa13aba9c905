SELECT dept, count(*) AS active_count, count(*) - count(salary) AS skipped_count,
       sum(salary)::DOUBLE AS total_payroll,
       round((1000 * sum(salary))::BIGINT // count(salary) * 0.001, 2)::DOUBLE AS avg_salary,
       min(salary)::DOUBLE AS min_salary, max(salary)::DOUBLE AS max_salary,
       sum(salary::DECIMAL(20, 2) * months_worked)::DOUBLE AS annual_pay,
       coalesce(count(*) > 2 AND avg(salary) > 65000, false) AS is_high_pay
FROM employees WHERE status = 'active' GROUP BY dept
