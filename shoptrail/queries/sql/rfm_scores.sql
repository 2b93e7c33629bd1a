WITH buyers AS (
    SELECT
        user_id,
        (max(max(event_time)) OVER ()::DATE - max(event_time)::DATE)::INTEGER AS recency_days,
        count(*) AS frequency,
        coalesce(sum(price), 0) AS spend,
        count(*) OVER () AS n
    FROM {{clean_events}}
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY user_id
)
SELECT
    user_id,
    recency_days,
    frequency,
    spend::DOUBLE AS monetary,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS m_score
FROM buyers
