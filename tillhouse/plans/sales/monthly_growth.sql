WITH months AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, sum(total_amount)::DOUBLE AS revenue
    FROM kept_orders WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT *, lag(revenue) OVER (ORDER BY order_month) AS prev_revenue,
       round((100 * (revenue - prev_revenue) / nullif(prev_revenue, 0))::DECIMAL(38, 9), 1)::DOUBLE
           AS growth_pct,
       CASE WHEN growth_pct > 0 THEN '↑ growth' WHEN growth_pct < 0 THEN '↓ decline'
            WHEN growth_pct = 0 THEN '→ flat' END AS trend
FROM months
