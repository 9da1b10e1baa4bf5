SELECT 'stage_accounts' AS model, 'staging' AS layer, 'view' AS kind, 24 AS column_count,
       count(*) AS row_count
FROM landed_accounts
UNION ALL SELECT 'stage_contacts', 'staging', 'view', 18, count(*) FROM landed_contacts
UNION ALL SELECT 'stage_opportunities', 'staging', 'view', 21, count(*) FROM landed_opportunities
UNION ALL SELECT 'current_accounts', 'intermediate', 'table', 21, count(*) FROM current_accounts
UNION ALL SELECT 'current_contacts', 'intermediate', 'table', 15, count(*) FROM current_contacts
UNION ALL
SELECT 'current_opportunities', 'intermediate', 'table', 18, count(*) FROM current_opportunities
UNION ALL SELECT 'dim_accounts', 'marts', 'table', 13, count(*) FROM dim_accounts
UNION ALL SELECT 'fact_opportunities', 'marts', 'table', 14, count(*) FROM fact_opportunities
UNION ALL SELECT 'opportunity_snapshots', 'marts', 'table', 7, count(*) FROM fact_opportunities
