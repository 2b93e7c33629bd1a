SELECT
    *,
    coalesce(
        nullif(trim(category_code, ' '), ''),
        (abs(coalesce(category_id, 0)::HUGEINT) % 50 + 1)::VARCHAR
    ) AS category
FROM shop_events
