FROM {{prepare_actions_job}}
