WITH grid AS (
    SELECT unnest(['Account', 'Contact', 'Opportunity']) AS sf_object, dag_run_id,
           min(extracted_at) AS run_time
    FROM delivered_rows GROUP BY dag_run_id
),
trail AS (
    SELECT sf_object, dag_run_id, run_time, coalesce(size, 0) AS batch_rows,
           coalesce(last_value(newest IGNORE NULLS) OVER runs, min(run_time) OVER runs) AS watermark
    FROM grid
    LEFT JOIN (SELECT sf_object, dag_run_id, count(*) AS size, max(changed_at) AS newest
               FROM delivered_rows GROUP BY ALL) USING (sf_object, dag_run_id)
    WINDOW runs AS (PARTITION BY sf_object ORDER BY run_time, dag_run_id)
)
SELECT *,
       (watermark < lag(watermark) OVER (PARTITION BY sf_object ORDER BY run_time, dag_run_id))
       IS TRUE AS moved_back
FROM trail
