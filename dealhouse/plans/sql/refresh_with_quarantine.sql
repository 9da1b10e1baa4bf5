WITH accounts AS (
    SELECT account_id, account_name, true AS known
    FROM (SELECT DISTINCT ON (account_id) * FROM stage_accounts
          ORDER BY extracted_at DESC, is_deleted IS TRUE, systemmodstamp DESC NULLS LAST)
    WHERE is_deleted IS NOT TRUE AND systemmodstamp IS NOT NULL
),
deals AS (
    SELECT DISTINCT ON (opportunity_id) * FROM stage_opportunities
    ORDER BY extracted_at DESC, is_deleted IS TRUE, systemmodstamp DESC NULLS LAST
)
SELECT opportunity_id, account_id, account_name, opportunity_name, stage_name, amount, probability,
       close_date, opportunity_type, is_closed, is_won, currency_iso_code,
       systemmodstamp AS source_last_modified_at, extracted_at AS raw_extracted_at
FROM deals LEFT JOIN accounts USING (account_id)
WHERE opportunity_id IS NOT NULL AND is_deleted IS NOT TRUE AND (amount < 0) IS NOT TRUE
  AND (account_id IS NULL OR known)
