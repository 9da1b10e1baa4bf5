WITH accounts AS (
    SELECT DISTINCT ON (id) id AS accountid, name AS account_name
    FROM extract_accounts
    WHERE as_flag(isdeleted) IS NOT TRUE
    ORDER BY as_instant(systemmodstamp) DESC NULLS LAST, extracted_at DESC
)
SELECT DISTINCT ON (id)
       id AS opportunity_id, accountid AS account_id, account_name, name AS opportunity_name,
       stagename AS stage_name, as_money(amount) AS amount, as_percent(probability) AS probability,
       as_date(closedate) AS close_date, type AS opportunity_type, as_flag(isclosed) AS is_closed,
       as_flag(iswon) AS is_won, currencyisocode AS currency_iso_code,
       as_instant(systemmodstamp) AS source_last_modified_at, extracted_at AS raw_extracted_at
FROM extract_opportunities LEFT JOIN accounts USING (accountid)
WHERE as_flag(isdeleted) IS NOT TRUE
ORDER BY source_last_modified_at DESC NULLS LAST, extracted_at DESC
