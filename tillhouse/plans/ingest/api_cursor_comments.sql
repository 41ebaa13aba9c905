WITH RECURSIVE comment_pages AS (
    SELECT resource_key AS thread, page_token, arg_max(doc, call_id) AS doc
    FROM json_responses WHERE endpoint = 'comments' AND kind = 'OBJECT' GROUP BY ALL
), reached AS (
    SELECT thread, [page_token] AS seen, doc FROM comment_pages WHERE page_token = 'start'
    UNION ALL
    SELECT p.thread, list_append(r.seen, p.page_token), p.doc
    FROM reached r JOIN comment_pages p ON p.thread = r.thread AND p.page_token = (r.doc ->> 'next')
    WHERE NOT list_contains(r.seen, p.page_token)
)
SELECT thread, len(seen)::INT AS page_no, item_no::INT AS item_no,
       CASE WHEN json_type(e, '$.id') LIKE '%INT' THEN try_cast(e ->> 'id' AS BIGINT) END AS comment_id,
       e ->> 'body' AS comment_text
FROM reached, unnest(doc -> '$.results[*]') WITH ORDINALITY AS comments(e, item_no)
