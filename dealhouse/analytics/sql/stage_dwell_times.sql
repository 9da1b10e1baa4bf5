WITH changes AS (
    SELECT * FROM deal_versions
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY systemmodstamp)
    QUALIFY row_number() OVER deal > 1 AND stage_name IS DISTINCT FROM lag(stage_name) OVER deal
),
stays AS (
    SELECT stage_name,
           (epoch_us(lead(systemmodstamp) OVER deal) - epoch_us(systemmodstamp)) / 86400e6 AS length
    FROM changes
    WINDOW deal AS (PARTITION BY opportunity_id ORDER BY systemmodstamp)
)
SELECT stage_name, count(*) AS stay_count, avg(length) AS mean_days, median(length) AS median_days,
       max(length) AS max_days
FROM stays
WHERE length IS NOT NULL
GROUP BY ALL
