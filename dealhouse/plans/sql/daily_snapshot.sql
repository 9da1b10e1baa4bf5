WITH taken AS (
    SELECT DISTINCT ON (opportunity_id)
           opportunity_id, DATE '2024-01-30' AS snapshot_date, stage_name, amount, probability,
           close_date, systemmodstamp AS source_last_modified_at
    FROM deals_at_runs
    WHERE run_day IN ('2024-01-30', '9999-01-01')
    ORDER BY run_day DESC
)
SELECT * FROM opportunity_snapshots ANTI JOIN taken USING (opportunity_id, snapshot_date)
UNION ALL
SELECT * FROM taken
