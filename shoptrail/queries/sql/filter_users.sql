FROM {{clean_users}} WHERE age BETWEEN 18 AND 64 AND lower(sex) = 'female'
