SELECT
    *,
    rate_pct = max(rate_pct) OVER (PARTITION BY task_id) AS is_best,
    rate_pct = min(rate_pct) OVER (PARTITION BY task_id) AS is_worst
FROM (
    SELECT task_id, page_flow, step, floor(convert_rate * 10000 + 0.5) / 100 AS rate_pct
    FROM {{page_conversion_job}}
)
