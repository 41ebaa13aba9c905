WITH posts AS (
    SELECT CASE WHEN json_type(e, '$.id') LIKE '%INT' THEN try_cast(e ->> 'id' AS BIGINT) END AS post_id,
           e ->> 'title' AS title,
           CASE WHEN json_type(e, '$.userId') LIKE '%INT' THEN try_cast(e ->> 'userId' AS BIGINT) END
               AS user_id
    FROM json_responses, unnest(doc -> '$[*]') WITH ORDINALITY AS items(e, item_no)
    WHERE endpoint = 'posts' AND post_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY call_id DESC, item_no DESC) = 1
), authors AS (
    SELECT resource_key, arg_max(doc, call_id) AS doc
    FROM json_responses WHERE endpoint = 'users' AND kind = 'OBJECT' GROUP BY ALL
)
SELECT posts.*, coalesce(doc ->> 'name', 'N/A') AS user_name, coalesce(doc ->> 'email', 'N/A') AS user_email,
       coalesce(doc ->> '$.company.name', 'N/A') AS user_company,
       coalesce(doc ->> '$.address.city', 'N/A') AS user_city
FROM posts LEFT JOIN authors ON resource_key = user_id::VARCHAR
