-- The well-formed lines of the relation "lines", with each field as text and as an integer.
WITH stripped AS (
    SELECT * EXCLUDE (line), regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
    FROM lines
),
tokens AS (
    SELECT *, regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS quoted FROM stripped
),
unquoted AS (
    SELECT *, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS field
    FROM tokens
    WHERE array_to_string(quoted, ',') = text
)
SELECT *, [if(regexp_full_match(f, ' *[+-]?\d+ *'), try_cast(f AS BIGINT), NULL) FOR f IN field] AS number
FROM unquoted
