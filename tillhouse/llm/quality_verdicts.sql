WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content, regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(content, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS filled_lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(content, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        len(filled_lines) - len(list_distinct(filled_lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        len(filled_lines) AS n_lines,
        length(regexp_replace(content, '[\x00-\x40\x5B-\x60\x7B-\x7F]', '', 'g')) AS n_letters,
        length(regexp_replace(content, '[^A-Z]', '', 'g')) AS n_capitals,
        len([i FOR i IN range(1, len(words)) IF words[i] = words[i + 1]]) AS n_doubled_words
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 25 * n_words
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 100 * n_letters >= 40 * word_chars
        AND 100 * n_capitals <= 60 * n_letters
        AND 100 * n_dup_lines <= 50 * n_lines
        AND 100 * n_doubled_words <= 35 * n_words AS kept
FROM measured
