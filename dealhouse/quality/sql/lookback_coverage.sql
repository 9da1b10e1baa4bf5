WITH firsts AS (
    SELECT sf_object, id, changed_at, min(extracted_at) AS arrived
    FROM delivered_rows WHERE id IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT max(changed_at) FROM delivered_rows
               WHERE sf_object = firsts.sf_object AND extracted_at < arrived) AS reached
    FROM firsts
)
SELECT sf_object, lookback_minutes, count(changed_at) AS versions,
       count(*) FILTER (changed_at < reached) AS late_versions,
       count(*) FILTER (changed_at < reached - to_minutes(lookback_minutes)) AS missed_versions
FROM (SELECT *, unnest([0, 10, 60, 1440, 4320, 10080]) AS lookback_minutes FROM compared)
GROUP BY ALL
