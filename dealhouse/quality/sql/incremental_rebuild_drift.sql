WITH RECURSIVE numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY sf_object ORDER BY extracted_at) AS pull
    FROM delivered_rows
),
pulls AS (
    SELECT sf_object, pull, max(changed_at) FILTER (is_live AND id IS NOT NULL) AS newest
    FROM numbered GROUP BY ALL
),
-- The newest change in the state before each pull.
reached(sf_object, pull, greatest_before) AS (
    SELECT sf_object, 2::BIGINT, newest FROM pulls WHERE pull = 1
    UNION ALL
    SELECT sf_object, pull + 1,
           if(newest >= coalesce(greatest_before, '1900-01-01 00:00:00Z'), newest, greatest_before)
    FROM reached JOIN pulls USING (sf_object, pull)
),
merged AS (
    SELECT sf_object, id, max(changed_at) AS incremental_stamp
    FROM numbered LEFT JOIN reached USING (sf_object, pull)
    WHERE is_live AND (pull = 1 OR changed_at >= coalesce(greatest_before, '1900-01-01 00:00:00Z'))
    GROUP BY ALL
),
rebuilt AS (
    SELECT sf_object, id, max(changed_at) AS rebuilt_stamp
    FROM standing_rows WHERE is_live GROUP BY ALL
)
SELECT sf_object, id,
       CASE WHEN merged.id IS NULL THEN 'missing'
            WHEN rebuilt.id IS NULL THEN 'lingering'
            WHEN coalesce(incremental_stamp, '-infinity') < rebuilt_stamp THEN 'behind'
            WHEN incremental_stamp > coalesce(rebuilt_stamp, '-infinity') THEN 'ahead' END AS drift,
       incremental_stamp, rebuilt_stamp
FROM merged FULL JOIN rebuilt USING (sf_object, id)
WHERE id IS NOT NULL AND drift IS NOT NULL
