WITH transactions AS (
    SELECT f[1] AS txn_date, f[3] AS kind, f[6] = 'SUCCESS' AS succeeded,
           CASE WHEN f[5] SIMILAR TO '-?\d{1,12}(\.\d{1,2})?' THEN f[5]::DECIMAL(14, 2) END AS amount
    FROM (SELECT [upper(trim(field, ' ')) FOR field IN string_split(log_line, '|')] AS f
          FROM service_log WHERE log_name = 'txn')
    WHERE len(f) >= 6 AND f[1] SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(f[1] AS DATE) IS NOT NULL
)
SELECT txn_date[:7] AS txn_month, count(*) AS txn_count, count(*) FILTER (succeeded) AS success_count,
       round((100 * success_count / txn_count)::DECIMAL(38, 9), 2)::DOUBLE AS success_pct,
       coalesce(sum(amount) FILTER (succeeded), 0)::DOUBLE AS success_amount,
       (coalesce(sum(amount) FILTER (succeeded AND kind = 'CREDIT'), 0)
        - coalesce(sum(amount) FILTER (succeeded AND kind = 'DEBIT'), 0))::DOUBLE AS net_amount
FROM transactions GROUP BY txn_month
