WITH actions AS {{filter_dates}}
FROM {{checkout_conversion}}
