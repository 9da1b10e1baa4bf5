SELECT snapshot_date,
       (row_number() OVER (PARTITION BY snapshot_date
                           ORDER BY abs(amount_change) DESC, opportunity_id))::INT AS mover_rank,
       opportunity_id, previous_date, previous_amount, amount, amount_change
FROM (SELECT *, amount::DECIMAL(28, 2) - previous_amount AS amount_change FROM history_rows)
WHERE amount_change <> 0
QUALIFY mover_rank <= 10
