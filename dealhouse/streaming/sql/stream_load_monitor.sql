SELECT as_utc_day(extracted_at) AS load_date, count(*) AS row_count,
       count(*) - count(id) AS null_ids,
       count(*) FILTER (as_flag(isdeleted)) AS deleted_rows,
       count(*) - count(as_instant(systemmodstamp)) AS missing_stamps,
       count(nullif(amount, '')) - count(as_money(amount)) AS bad_amounts,
       count(*) FILTER (as_money(amount) < 0) AS negative_amounts
FROM landed_opportunities
GROUP BY ALL
