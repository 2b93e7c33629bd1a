-- 32-bit Murmur3 with seed 42: whole 4-byte words first, then each leftover byte as a word.
WITH texts AS (
    SELECT user_id, salt, [ascii(c)::UBIGINT FOR c IN string_split(salt || user_id, '')] AS b
    FROM (SELECT DISTINCT user_id, unnest(['', 'p', 'c', 's']) AS salt FROM shop_events)
    WHERE user_id IS NOT NULL
),
words AS (
    SELECT
        *,
        [b[i] + b[i + 1] * 256 + b[i + 2] * 65536 + b[i + 3] * 16777216 FOR i IN range(1, len(b) - 2, 4)]
            || b[len(b) // 4 * 4 + 1:] AS word
    FROM texts
),
scrambled AS (
    SELECT
        *,
        [(k * 32768 + k // 131072) % 4294967296 * 461845907 % 4294967296
            FOR k IN [w::HUGEINT * 3432918353 % 4294967296 FOR w IN word]] AS keys
    FROM words
),
mixed AS (
    SELECT
        user_id,
        salt,
        xor(len(b), list_reduce(
            [42::HUGEINT] || keys,
            lambda h, k: ((xor(h, k) * 8192 + xor(h, k) // 524288) * 5 + 3864292196) % 4294967296
        )) AS h0,
        xor(h0, h0 // 65536) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 // 8192) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 // 65536) AS h3,
        least(h3, 4294967296 - h3)::BIGINT AS hashed
    FROM scrambled
)
SELECT
    user_id,
    'kaggle_' || user_id AS username,
    'user_' || user_id AS name,
    (max(hashed) FILTER (salt = '') % 50 + 18)::INTEGER AS age,
    ['student', 'office worker', 'labourer', 'freelancer', 'teacher', 'doctor', 'merchant',
        'programmer', 'designer', 'operations'][max(hashed) FILTER (salt = 'p') % 10 + 1] AS professional,
    ['Beijing', 'Shanghai', 'Shenzhen', 'Guangzhou', 'Hangzhou', 'Chengdu', 'Wuhan', 'Nanjing',
        'Chongqing', 'Xi''an'][max(hashed) FILTER (salt = 'c') % 10 + 1] AS city,
    if(max(hashed) FILTER (salt = 's') % 2 = 0, 'male', 'female') AS sex
FROM mixed
GROUP BY user_id
