WITH watermarks AS (
    SELECT batch_no, greatest((SELECT max(order_date) FROM raw_orders),
                              (SELECT max(order_date) FROM clean_changes c WHERE c.batch_no < b.batch_no))
                         AS watermark
    FROM (SELECT DISTINCT batch_no FROM clean_changes) b
), batches AS (
    SELECT batch_no, watermark, count(*) AS received,
           count(*) FILTER (order_date > coalesce(watermark, '-infinity')) AS appended,
           count(*) FILTER (order_date <= watermark) AS late, count(*) FILTER (order_date IS NULL) AS undated
    FROM clean_changes JOIN watermarks USING (batch_no) GROUP BY ALL
)
SELECT *, ((SELECT count(*) FROM raw_orders) + sum(appended) OVER (ORDER BY batch_no))::BIGINT AS bronze_rows
FROM batches
