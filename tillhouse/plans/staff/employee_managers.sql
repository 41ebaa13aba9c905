SELECT e.emp_id, e.emp_name, m.emp_name AS manager_name, m.job_title AS manager_title,
       coalesce(e.salary > m.salary, false) AS earns_more,
       (SELECT count(*) FROM employees r WHERE r.manager_id = e.emp_id) AS direct_reports,
       (SELECT round(avg(r.age))::INT FROM employees r WHERE r.manager_id = e.emp_id) AS avg_report_age,
       CASE WHEN e.manager_id IS NULL THEN 'Root'
            WHEN e.emp_id IN (SELECT manager_id FROM employees) THEN 'Inner' ELSE 'Leaf' END AS node_type
FROM employees e LEFT JOIN employees m ON m.emp_id = e.manager_id
