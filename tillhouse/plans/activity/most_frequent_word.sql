WITH words AS (
    SELECT doc_id, word, count(*) AS uses, min(word_no) AS first_no
    FROM (SELECT doc_id, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS word_no
          FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^[:space:]]+') AS pieces FROM documents))
    GROUP BY ALL
)
SELECT doc_id, coalesce(sum(uses), 0)::BIGINT AS word_count, count(word) AS distinct_words,
       first(word ORDER BY uses DESC, first_no) AS top_word, coalesce(max(uses), 0) AS top_count
FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id
