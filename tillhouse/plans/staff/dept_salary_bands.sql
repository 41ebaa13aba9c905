WITH staff AS (
    SELECT dept, salary > avg(salary) OVER () AS is_above,
           CASE WHEN salary < 50000 THEN 'low' WHEN salary <= 80000 THEN 'middle'
                WHEN salary > 80000 THEN 'high' END AS own_band
    FROM employees
)
SELECT dept, band, count(*) FILTER (own_band = band) AS employees,
       count(*) FILTER (own_band = band AND is_above) AS above_average
FROM (SELECT *, unnest(['low', 'middle', 'high']) AS band FROM staff) GROUP BY dept, band
