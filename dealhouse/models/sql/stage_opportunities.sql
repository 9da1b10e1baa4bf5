SELECT id AS opportunity_id, accountid AS account_id, name AS opportunity_name,
       stagename AS stage_name, as_money(amount) AS amount, as_percent(probability) AS probability,
       as_date(closedate) AS close_date, type AS opportunity_type,
       forecastcategoryname AS forecast_category_name, as_flag(isclosed) AS is_closed,
       as_flag(iswon) AS is_won, leadsource AS lead_source, nextstep AS next_step,
       ownerid AS owner_id, currencyisocode AS currency_iso_code, as_flag(isdeleted) AS is_deleted,
       as_instant(createddate) AS created_at, as_instant(lastmodifieddate) AS last_modified_at,
       as_instant(systemmodstamp) AS systemmodstamp, extracted_at, dag_run_id
FROM landed_opportunities
