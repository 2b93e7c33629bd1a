WITH texts AS (
    SELECT
        task_id,
        if(upper(trim(task_type, ' ')) IN ('TOP10', 'RANDOM', 'PROFILE', 'ASSOCIATION'),
            upper(trim(task_type, ' ')), 'SESSION') AS task_type,
        try_cast(coalesce(nullif(trim(task_param, ' '), ''), '{}') AS JSON) AS param
    FROM analysis_tasks
),
given AS (
    SELECT
        *,
        [nullif(trim(v, ' '), '') FOR v IN json_extract_string(param, [
            '$.startDate', '$.endDate', '$.minAge', '$.maxAge', '$.sex', '$.professions', '$.cities',
            '$.keywords', '$.categoryIds', '$.targetPageFlow', '$.extractNumber', '$.minSupport',
            '$.minConfidence'
        ])] AS text
    FROM texts
),
typed AS (
    SELECT
        *,
        [if(regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001', try_cast(v AS DATE), NULL)
            FOR v IN text] AS day,
        [if(regexp_full_match(v, '[+-]?\d+'), try_cast(v AS INTEGER), NULL) FOR v IN text] AS number,
        [if(try_cast(v AS DOUBLE) BETWEEN 0 AND 1, try_cast(v AS DOUBLE), NULL) FOR v IN text] AS share,
        [[trim(i, ' ') FOR i IN string_split(coalesce(v, ''), ',') IF trim(i, ' ') <> '']
            FOR v IN text] AS items
    FROM given
),
runnable AS (
    SELECT
        task_id,
        day[1] AS start_date,
        day[2] AS end_date,
        coalesce(number[3], 0) AS min_age,
        coalesce(number[4], 999) AS max_age,
        lower(text[5]) AS sex,
        items[6] AS professions,
        items[7] AS cities,
        items[8] AS keywords,
        items[9] AS category_ids,
        text[10] AS target_page_flow,
        coalesce(number[11], 100) AS extract_number,
        coalesce(share[12], 0.01) AS min_support,
        coalesce(share[13], 0.3) AS min_confidence
    FROM typed
    WHERE json_type(param) = 'OBJECT'
        AND NOT (task_type = 'RANDOM' AND extract_number < 0)
        AND NOT (task_type = 'ASSOCIATION' AND list_count(share[12:13]) < list_count(text[12:13]))
)
SELECT texts.task_id, task_type, runnable.task_id IS NOT NULL AS valid, runnable.* EXCLUDE (task_id)
FROM texts LEFT JOIN runnable ON texts.task_id = runnable.task_id
