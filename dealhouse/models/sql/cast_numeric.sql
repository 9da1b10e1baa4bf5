SELECT id, extracted_at, as_money(amount) AS amount, as_percent(probability) AS probability
FROM landed_opportunities
