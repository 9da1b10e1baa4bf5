WITH all_lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number,
    FROM (SELECT doc_id, string_split(nullif(text, ''), chr(10)) AS lines FROM documents)
), line_windows AS (
    SELECT doc_id, number, list(bare) OVER three AS content, list(number) OVER three AS numbers
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM all_lines)
    WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), removed_lines AS (
    SELECT DISTINCT doc_id, unnest(numbers) AS number, true AS removed
    FROM (
        SELECT * FROM line_windows WHERE len(content) = 3
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
    )
)
SELECT doc_id,
    CASE WHEN count(removed) = 0 THEN text
        ELSE coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (removed IS NULL), '')
    END AS text,
    count(number) AS n_lines,
    count(removed) AS n_removed
FROM documents LEFT JOIN all_lines USING (doc_id) LEFT JOIN removed_lines USING (doc_id, number)
GROUP BY doc_id, documents.text
