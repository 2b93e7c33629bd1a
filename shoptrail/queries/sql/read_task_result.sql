SELECT task_id, task_name, category_id, rank, click_count, order_count, pay_count
FROM {{top_categories_job}} JOIN analysis_tasks USING (task_id)
QUALIFY dense_rank() OVER (ORDER BY create_time DESC NULLS LAST, task_id DESC) = 1
