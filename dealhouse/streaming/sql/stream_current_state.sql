SELECT * FROM current_opportunities
