WITH ids AS (
    SELECT sf_object, extracted_at, id, count(*) AS size,
           coalesce(max(changed_at), '-infinity') AS newest
    FROM delivered_rows GROUP BY ALL
),
compared AS (
    SELECT *, (SELECT max(newest) FROM ids AS earlier
               WHERE earlier.sf_object = ids.sf_object AND earlier.id = ids.id
                 AND earlier.extracted_at < ids.extracted_at) AS known
    FROM ids
),
late AS (
    SELECT sf_object, extracted_at, count(*) AS late_rows
    FROM delivered_rows AS own
    WHERE changed_at + INTERVAL 10 MINUTE < (
        SELECT max(changed_at) FROM delivered_rows AS earlier
        WHERE earlier.sf_object = own.sf_object AND earlier.extracted_at < own.extracted_at)
    GROUP BY ALL
)
SELECT sf_object, extracted_at, sum(size)::BIGINT AS row_count,
       sum(if(id IS NULL, size, 0))::BIGINT AS null_id_rows,
       count(id) FILTER (known IS NULL) AS new_ids,
       count(id) FILTER (newest > known) AS changed_ids,
       count(id) FILTER (newest = known) AS redelivered_ids,
       count(id) FILTER (newest < known) AS stale_ids,
       coalesce(max(late_rows), 0) AS late_rows
FROM compared LEFT JOIN late USING (sf_object, extracted_at)
GROUP BY sf_object, extracted_at
