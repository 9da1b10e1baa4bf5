WITH suite(check_name, severity, column_name, models) AS (
    VALUES
    ('not_null', 'error', 'account_id', ['stage_accounts', 'current_accounts', 'dim_accounts']),
    ('not_null', 'error', 'contact_id', ['stage_contacts', 'current_contacts']),
    ('not_null', 'error', 'opportunity_id', ['stage_opportunities', 'current_opportunities',
                                             'fact_opportunities', 'opportunity_snapshots']),
    ('not_null', 'error', 'systemmodstamp', ['current_accounts']),
    ('not_null', 'error', 'snapshot_date', ['opportunity_snapshots']),
    ('unique', 'error', 'account_id', ['stage_accounts', 'current_accounts', 'dim_accounts']),
    ('unique', 'error', 'contact_id', ['current_contacts']),
    ('unique', 'error', 'opportunity_id', ['current_opportunities', 'fact_opportunities']),
    ('relationships', 'error', 'account_id', ['current_opportunities', 'fact_opportunities']),
    ('accepted_values', 'warn', 'account_type', ['stage_accounts']),
    ('accepted_values', 'warn', 'stage_name', ['stage_opportunities']),
    ('non_negative', 'error', '*', ['fact_opportunities']),
    ('stage_drift', 'warn', '*', ['fact_opportunities']),
    ('zero_volume_days', 'info', '*', ['fact_opportunities']),
    ('snapshot_grain', 'error', '*', ['opportunity_snapshots']),
    ('cast_failure_ratio', 'warn', '*', ['stage_accounts']),
    ('freshness', 'warn', '*', ['stage_opportunities'])
),
found(check_name, model, column_name) AS (
    SELECT 'not_null', model, column_name FROM check_not_null
    UNION ALL SELECT 'unique', model, column_name FROM check_unique
    UNION ALL SELECT 'relationships', model, column_name FROM check_relationships
    UNION ALL SELECT 'accepted_values', model, column_name FROM check_accepted_values
    UNION ALL SELECT 'non_negative', 'fact_opportunities', '*' FROM check_non_negative
    UNION ALL SELECT 'stage_drift', 'fact_opportunities', '*' FROM check_stage_drift
    UNION ALL SELECT 'zero_volume_days', 'fact_opportunities', '*' FROM check_zero_volume_days
    UNION ALL SELECT 'snapshot_grain', 'opportunity_snapshots', '*' FROM check_snapshot_grain
    UNION ALL
    SELECT 'cast_failure_ratio', 'stage_accounts', '*' FROM check_cast_failure_ratio WHERE fires
    UNION ALL
    SELECT 'freshness', 'stage_opportunities', '*' FROM check_freshness
    WHERE fires AND checked_at = '2024-01-31 00:00:00Z'
)
SELECT model, check_name, column_name, severity, count(found.model) AS failures,
       if(failures = 0, 'pass', severity) AS status
FROM (SELECT *, unnest(models) AS model FROM suite)
LEFT JOIN found USING (check_name, model, column_name)
GROUP BY model, check_name, column_name, severity
