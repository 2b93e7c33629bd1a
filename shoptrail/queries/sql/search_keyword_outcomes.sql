WITH timed AS (
    SELECT *, lower(search_keyword) AS searched
    FROM {{clean_actions}}
    WHERE session_id IS NOT NULL AND action_time IS NOT NULL
),
credited AS (
    SELECT
        *,
        (max({'at': action_time, 'word': searched}) FILTER (searched IS NOT NULL)
            OVER (PARTITION BY session_id ORDER BY action_time)).word AS keyword
    FROM timed
),
searches AS (
    SELECT searched AS keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions
    FROM timed
    WHERE searched IS NOT NULL
    GROUP BY searched
)
SELECT
    keyword,
    searches,
    sessions,
    count(click_category_id) AS click_count,
    count(*) FILTER (len(order_category_ids) > 0) AS order_count,
    count(*) FILTER (len(pay_category_ids) > 0) AS pay_count
FROM searches LEFT JOIN credited USING (keyword)
GROUP BY keyword, searches, sessions
