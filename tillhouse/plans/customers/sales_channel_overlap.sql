WITH web AS (
    SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL AND emp_id IS NULL
), sellers AS (
    SELECT customer_id FROM raw_orders WHERE customer_id IS NOT NULL AND emp_id IS NOT NULL
)
SELECT (SELECT count(*) FROM (FROM web UNION FROM sellers)) AS buyers,
       (SELECT count(*) FROM (FROM web INTERSECT FROM sellers)) AS both_channels,
       (SELECT count(*) FROM (FROM web EXCEPT FROM sellers)) AS web_only,
       (SELECT count(*) FROM (FROM sellers EXCEPT FROM web)) AS seller_only,
       (SELECT count(*) FROM ((FROM web EXCEPT FROM sellers) UNION (FROM sellers EXCEPT FROM web))) AS one_channel
