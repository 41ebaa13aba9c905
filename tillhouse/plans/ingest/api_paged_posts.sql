WITH RECURSIVE post_pages AS (
    SELECT resource_key AS board, page_token, arg_max(doc, call_id) AS doc
    FROM json_responses WHERE endpoint = 'posts' AND kind = 'ARRAY' GROUP BY ALL
), reached AS (
    SELECT board, 1 AS page_no, doc FROM post_pages WHERE page_token = '1' AND json_array_length(doc) > 0
    UNION ALL
    SELECT p.board, r.page_no + 1, p.doc
    FROM reached r JOIN post_pages p ON p.board = r.board AND p.page_token = (r.page_no + 1)::VARCHAR
    WHERE json_array_length(p.doc) > 0
)
SELECT board, page_no, item_no::INT AS item_no,
       CASE WHEN json_type(e, '$.id') LIKE '%INT' THEN try_cast(e ->> 'id' AS BIGINT) END AS post_id,
       CASE WHEN json_type(e, '$.userId') LIKE '%INT' THEN try_cast(e ->> 'userId' AS BIGINT) END AS user_id,
       e ->> 'title' AS title
FROM reached, unnest(doc -> '$[*]') WITH ORDINALITY AS posts(e, item_no)
