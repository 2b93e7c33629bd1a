WITH threshold AS (SELECT 0.01::DOUBLE AS min_support)
SELECT * EXCLUDE (freq, basket_count) FROM {{mined_rules}} WHERE confidence >= 0.3
