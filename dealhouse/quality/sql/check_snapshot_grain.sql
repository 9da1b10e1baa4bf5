SELECT opportunity_id, snapshot_date, count(*) AS record_count
FROM opportunity_snapshots
GROUP BY ALL
HAVING record_count > 1
