-- The depth counters of the relation "stats" as labelled rows.
SELECT
    task_id,
    unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest(['1-3', '4-6', '7-9', '10-30', '30-60', '>60']) AS label,
    unnest([
        step_length_1_3, step_length_4_6, step_length_7_9, step_length_10_30, step_length_30_60,
        step_length_60
    ]) AS sessions
FROM stats
