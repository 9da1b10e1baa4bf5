SELECT * EXCLUDE (fetched_at, changed_at, is_due) FROM offered_opportunities WHERE is_due
