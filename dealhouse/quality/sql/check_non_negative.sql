SELECT opportunity_id, amount FROM current_opportunities WHERE amount < 0
