SELECT * REPLACE (array_to_string(antecedent, ',') AS antecedent) FROM {{association_rules}}
