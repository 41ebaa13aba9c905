SELECT b.* REPLACE (monetary::DOUBLE AS monetary), r_score + f_score + m_score AS rfm_score,
       CASE WHEN r_score = 4 AND f_score >= 3 AND m_score >= 3 THEN 'Champion'
            WHEN f_score >= 3 AND m_score >= 3 THEN 'Loyal'
            WHEN r_score <= 2 AND f_score >= 2 THEN 'At Risk' ELSE 'Lost' END AS segment,
       full_name, state
FROM scored_buyers b LEFT JOIN clean_customers USING (customer_id)
