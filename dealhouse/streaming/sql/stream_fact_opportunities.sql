SELECT * FROM fact_opportunities
