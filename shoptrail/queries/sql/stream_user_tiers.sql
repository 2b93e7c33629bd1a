FROM {{user_tiers}}
