WITH fields AS (
    SELECT line_id, split_part(word, '=', 1) AS field_name,
           arg_max(word[strpos(word, '=') + 1:], word_no) AS field_value
    FROM app_entries, unnest(words) WITH ORDINALITY AS w(word, word_no)
    WHERE word LIKE '%=%' GROUP BY ALL
)
SELECT line_id, field_name, field_value, log_date, log_time, log_level
FROM app_entries LEFT JOIN fields USING (line_id)
