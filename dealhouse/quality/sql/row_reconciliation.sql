SELECT sf_object, count(*) AS delivered_rows, count(*) FILTER (NOT is_live) AS deleted_rows,
       count(*) FILTER (is_live AND copy_no > 1) AS repeated_rows,
       count(*) FILTER (is_live AND copy_no = 1 AND age > 1) AS superseded_rows,
       count(*) FILTER (is_live AND copy_no = 1 AND age = 1) AS current_rows
FROM (SELECT *, row_number() OVER (PARTITION BY sf_object, id, is_live, changed_at) AS copy_no,
             rank() OVER (PARTITION BY sf_object, id, is_live ORDER BY changed_at DESC) AS age
      FROM delivered_rows)
GROUP BY ALL
