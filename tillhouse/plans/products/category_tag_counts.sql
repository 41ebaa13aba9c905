WITH shared AS (
    SELECT category, lower(trim(raw_tag, ' ')) AS tag, count(DISTINCT product_id) AS carriers
    FROM (SELECT *, unnest(tags) AS raw_tag FROM clean_products)
    WHERE tag <> '' GROUP BY ALL HAVING carriers >= 2
), lists AS (
    SELECT category, list(tag ORDER BY carriers DESC, tag) AS names,
           list(carriers ORDER BY carriers DESC, tag) AS counts
    FROM shared GROUP BY category
)
SELECT c.category, products, map(coalesce(names, []), coalesce(counts, [])) AS tag_counts,
       coalesce(names[:3], []) AS top_tags
FROM (SELECT category, count(*) AS products FROM clean_products GROUP BY category) c
LEFT JOIN lists ON lists.category IS NOT DISTINCT FROM c.category
