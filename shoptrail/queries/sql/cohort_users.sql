WITH users AS {{clean_users}}
FROM {{cohort_members}}
