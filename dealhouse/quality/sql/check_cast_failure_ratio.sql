SELECT count(nullif(annualrevenue, '')) AS raw_populated,
       count(as_money(annualrevenue)) AS typed_populated,
       (raw_populated - typed_populated) / greatest(raw_populated, 1) AS failure_ratio,
       20 * (raw_populated - typed_populated) > raw_populated AS fires
FROM landed_accounts
