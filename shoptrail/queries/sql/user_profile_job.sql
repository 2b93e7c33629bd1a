SELECT task_id, tiers.*
FROM {{task_parameters}}, {{tier_summary}} AS tiers
WHERE valid AND task_type = 'PROFILE'
