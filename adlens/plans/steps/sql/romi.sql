SELECT * FROM (${romi_null_safe}) WHERE total_spend > 0
