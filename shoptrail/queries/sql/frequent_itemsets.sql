WITH threshold AS (SELECT 0.01::DOUBLE AS min_support)
SELECT items, item_count, freq, freq / basket_count AS support FROM {{mined_itemsets}}
