"""DuckDB SQL for the ready-made queries whose results SQL can state. The tests compare the two."""

from crankline.llm.quality_rules import STOP_WORDS

RULE_VERDICTS = rf"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), summed AS (
    SELECT doc_id, sum(length(word))::BIGINT AS word_chars,
           count(*) FILTER (lower(word) IN {STOP_WORDS}) AS n_stop_words
    FROM placed GROUP BY doc_id
), counted AS (
    SELECT doc_id, len(words) AS n_words, coalesce(word_chars, 0) AS word_chars, n_stop_words,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           len(list_filter(lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣▪][\x20\x09-\x0D]')))
               AS n_bullet_lines,
           len(list_filter(lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) AS n_cut_lines
    FROM cut LEFT JOIN summed USING (doc_id) LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_short' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.2 * n_words THEN 'symbols' END,
        CASE WHEN n_stop_words < 0.03 * n_words THEN 'few_stop_words' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN n_bullet_lines > 0.9 * n_lines THEN 'bullet_lines' END,
        CASE WHEN 2 * n_cut_lines > n_lines THEN 'cut_lines' END) AS broken_rules
    FROM counted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, broken_rules = '' AS kept, broken_rules
FROM judged
"""

COMMON_LINE_REMOVAL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper
    FROM keyed WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line, line_no, coalesce(keeper <> doc_id, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS hex_digest,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       -- Five hexadecimal digits make four letters of base32.
       array_to_string(list_transform(range(32), lambda n: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           1 + ((('0x' || substr(hex_digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) & 31), 1
       )), '') AS payload_digest,
       CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads
"""
