SELECT CASE WHEN DATE '2025-01-01' - signup_date BETWEEN 0 AND 60 THEN 'New Customer'
            WHEN r_score + f_score + m_score >= 10 THEN 'Champion'
            WHEN r_score + f_score + m_score >= 7 THEN 'Loyal'
            WHEN r_score + f_score + m_score >= 4 THEN 'At Risk' ELSE 'Lost' END AS segment,
       count(*) AS customers,
       round((1000 * sum(monetary))::BIGINT // count(monetary) * 0.001, 2)::DOUBLE AS avg_spend,
       round(avg(recency_days)::DECIMAL(38, 9), 1)::DOUBLE AS avg_recency_days
FROM scored_buyers LEFT JOIN clean_customers USING (customer_id) GROUP BY ALL
