WITH keyed(model, column_name, record_id, changed_at) AS (
    SELECT 'stage_accounts', 'account_id', account_id, systemmodstamp FROM stage_accounts
    UNION ALL
    SELECT 'current_accounts', 'account_id', account_id, systemmodstamp FROM current_accounts
    UNION ALL
    SELECT 'dim_accounts', 'account_id', account_id, source_last_modified_at FROM dim_accounts
    UNION ALL
    SELECT 'stage_contacts', 'contact_id', contact_id, systemmodstamp FROM stage_contacts
    UNION ALL
    SELECT 'current_contacts', 'contact_id', contact_id, systemmodstamp FROM current_contacts
    UNION ALL
    SELECT 'stage_opportunities', 'opportunity_id', opportunity_id, systemmodstamp
    FROM stage_opportunities
    UNION ALL
    SELECT 'current_opportunities', 'opportunity_id', opportunity_id, systemmodstamp
    FROM current_opportunities
    UNION ALL
    SELECT 'fact_opportunities', 'opportunity_id', opportunity_id, source_last_modified_at
    FROM fact_opportunities
    UNION ALL
    SELECT 'opportunity_snapshots', 'opportunity_id', opportunity_id, source_last_modified_at
    FROM opportunity_snapshots
)
SELECT * FROM keyed WHERE record_id IS NULL
UNION ALL
SELECT 'current_accounts', 'systemmodstamp', account_id, systemmodstamp
FROM current_accounts WHERE systemmodstamp IS NULL
UNION ALL
SELECT 'opportunity_snapshots', 'snapshot_date', opportunity_id, source_last_modified_at
FROM opportunity_snapshots WHERE snapshot_date IS NULL
