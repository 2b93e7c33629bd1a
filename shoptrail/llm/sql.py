"""DuckDB SQL reference implementations of selected corpus queries, not optimized for scale."""

from shoptrail.llm.quality import STOP_WORDS

QUALITY_RULES_SQL = rf"""
WITH stop_words AS (
    SELECT unnest([word, upper(word[1]) || word[2:]]) AS word FROM unnest({STOP_WORDS}) AS t(word)
), texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\s\v]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, lag(word) OVER in_order AS previous,
           list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM placed WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT *, len(ahead) = 5 AND count(*) OVER (PARTITION BY doc_id, ahead) > 1 AS opens_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(opens_repeat) OVER behind AS hit
    FROM repeats WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
), word_counts AS (
    SELECT doc_id, count(*) FILTER (hit) AS repeated, count(*) FILTER (word = previous) AS doubled,
           count(*) FILTER (word IN (FROM stop_words)) AS stops
    FROM covered GROUP BY doc_id
), measures AS (
    SELECT doc_id, lines, doubled, stops, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeated, 0) AS n_repeat_words
    FROM texts LEFT JOIN word_counts USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_passages', NULL),
        if(word_chars < 2.5 * n_words OR word_chars > 12 * n_words, 'word_length', NULL),
        if(n_symbols > 0.1 * n_words, 'symbols', NULL),
        if(n_words >= 50 AND stops < 0.04 * n_words, 'few_stop_words', NULL),
        if(doubled > 0.5 * n_words, 'stutter', NULL),
        if(n_dup_lines > 0.4 * len(lines), 'repeated_lines', NULL),
        if(len([l FOR l IN lines IF regexp_matches(l, '^[\s\v]*[-*•][\s\v]')]) > 0.9 * len(lines),
           'bullet_lines', NULL),
        if(len([l FOR l IN lines IF regexp_matches(l, '(\.\.\.|…)[\s\v]*$')]) > 0.3 * len(lines),
           'ellipsis_lines', NULL)
    ) AS failed_rules
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM judged
"""

EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DEDUP_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) AS a
    JOIN (FROM shingles JOIN sizes USING (doc_id)) AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
