SELECT opportunity_id, opportunity_name, account_name, stage_name, amount, probability, close_date,
       (close_date - DATE '2024-01-31')::INTEGER AS days_to_close,
       amount::DECIMAL(28, 2) * probability * 0.01 AS weighted_amount
FROM open_deals
WHERE probability >= 70 AND days_to_close BETWEEN 0 AND 30
