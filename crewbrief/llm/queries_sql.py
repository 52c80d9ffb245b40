"""DuckDB implementations of the corpus queries that can be expressed in SQL."""

from crewbrief.llm.measures import STOP_WORDS

_STOP_WORD_LITERALS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in STOP_WORDS
)

QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, start, string_agg(word, ' ') OVER eight AS wording, count(*) OVER eight AS length
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM parts)
    WINDOW eight AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows WHERE length = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1),
         range(8) steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(regexp_extract_all(whole, '\p{{Lu}}')) AS n_capitals, len(lines) AS n_lines,
           len([word FOR word IN words IF list_contains([{_STOP_WORD_LITERALS}], word)]) AS n_stop_words,
           len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]')]) AS n_bullet_lines,
           len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines
    FROM parts LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 30 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 10 * n_capitals > 4 * word_chars THEN 'many_capitals' END,
        CASE WHEN 50 * n_stop_words < n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 10 * n_bullet_lines > 9 * n_lines THEN 'bullet_list' END,
        CASE WHEN 10 * n_ellipsis_lines > 3 * n_lines THEN 'cut_off_lines' END) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS MATERIALIZED (
    SELECT DISTINCT item_id, least(len(words), 13) AS length,
           unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS wording
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, length, unnest(range(1, len(words) - length + 2)) AS start,
           unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS wording
    FROM docs, (SELECT DISTINCT length FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + length)) AS hit
        FROM runs JOIN windows USING (length, wording)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""
