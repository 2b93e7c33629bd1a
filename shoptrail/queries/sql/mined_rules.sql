-- Every rule within the mined itemsets, if there are at least ten baskets.
WITH itemsets AS MATERIALIZED {{mined_itemsets}},
splits AS (
    SELECT [i FOR i IN items IF i <> consequent] AS antecedent, consequent, freq, basket_count
    FROM (SELECT *, unnest(items) AS consequent FROM itemsets)
)
SELECT
    s.*,
    s.freq / s.basket_count AS support,
    s.freq / x.freq AS confidence,
    confidence / (y.freq / s.basket_count) AS lift
FROM splits AS s
JOIN itemsets AS x ON x.items = s.antecedent
JOIN itemsets AS y ON y.items = [s.consequent]
WHERE s.basket_count >= 10
