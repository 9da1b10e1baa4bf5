SELECT 'stage_accounts' AS model, 'account_type' AS column_name, type AS bad_value,
       count(*) AS record_count
FROM landed_accounts WHERE type NOT IN (FROM known_account_types) GROUP BY type
UNION ALL
SELECT 'stage_opportunities', 'stage_name', stagename, count(*)
FROM landed_opportunities WHERE stagename NOT IN (FROM known_stages) GROUP BY stagename
