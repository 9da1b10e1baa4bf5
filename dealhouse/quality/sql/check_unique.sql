WITH keyed(model, column_name, key_value) AS (
    SELECT 'stage_accounts', 'account_id', id FROM standing_accounts
    UNION ALL SELECT 'current_accounts', 'account_id', account_id FROM current_accounts
    UNION ALL SELECT 'dim_accounts', 'account_id', account_id FROM dim_accounts
    UNION ALL SELECT 'current_contacts', 'contact_id', contact_id FROM current_contacts
    UNION ALL
    SELECT 'current_opportunities', 'opportunity_id', opportunity_id FROM current_opportunities
    UNION ALL SELECT 'fact_opportunities', 'opportunity_id', opportunity_id FROM fact_opportunities
)
SELECT *, count(key_value) AS record_count FROM keyed GROUP BY ALL HAVING record_count > 1
