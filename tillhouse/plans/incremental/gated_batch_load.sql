WITH batches AS (
    SELECT batch_no, count(*) AS total, count(*) FILTER (total_amount = -1) AS corrupted,
           round((100 * corrupted / total)::DECIMAL(38, 9), 1)::DOUBLE AS corrupt_pct,
           coalesce(sum(total_amount) FILTER (total_amount <> -1), 0)::DOUBLE AS valid_sum
    FROM clean_changes GROUP BY batch_no
), verdicts AS (
    SELECT batch_no, CASE WHEN batch_no = failed THEN 'FAIL' WHEN batch_no > failed THEN 'SKIPPED'
                          ELSE 'PASS' END AS status
    FROM (SELECT batch_no, min(batch_no) FILTER (corrupted > 0.4 * total) OVER () AS failed FROM batches)
)
SELECT v.*, b.* EXCLUDE (batch_no)
FROM verdicts v LEFT JOIN batches b ON b.batch_no = v.batch_no AND status <> 'SKIPPED'
