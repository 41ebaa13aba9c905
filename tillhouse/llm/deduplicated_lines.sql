WITH text_lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM text_lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, line_no AS first_line, lead(line_no, 2) OVER in_text AS last_line,
        [content, lead(content) OVER in_text, lead(content, 2) OVER in_text] AS contents
    FROM filled
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY last_line IS NOT NULL
), later AS (
    SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first_line) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS line_no, true AS is_cut FROM later
)
SELECT doc_id, count(line_no) AS n_lines, count(is_cut) AS n_removed,
    CASE WHEN count(line_no) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_cut IS NULL), '') END AS text
FROM documents LEFT JOIN text_lines USING (doc_id) LEFT JOIN covered USING (doc_id, line_no)
GROUP BY doc_id
