SELECT *, filled_rows / row_count AS fill_rate,
       lag(filled_rows / row_count) OVER pulls AS previous_rate,
       (2 * abs(filled_rows * lag(row_count) OVER pulls - lag(filled_rows) OVER pulls * row_count)
        > row_count * lag(row_count) OVER pulls) IS TRUE AS drifted
FROM (SELECT sf_object, extracted_at, column_name, count(*) AS row_count,
             count(nullif(cell, '')) AS filled_rows
      FROM landed_cells GROUP BY ALL)
WINDOW pulls AS (PARTITION BY sf_object, column_name ORDER BY extracted_at)
