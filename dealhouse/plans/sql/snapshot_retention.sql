SELECT DISTINCT *
FROM opportunity_snapshots
QUALIFY max(snapshot_date) OVER () - snapshot_date < 7
     OR snapshot_date = max(snapshot_date) OVER (PARTITION BY date_trunc('week', snapshot_date))
