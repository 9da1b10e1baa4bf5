WITH item_words AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
        least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
), item_shingles AS (
    SELECT item_id, width, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (
        SELECT item_id, width, list_distinct(
            [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
        ) AS shingles
        FROM item_words
    )
), document_runs AS (
    SELECT doc_id,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents)
    )
), document_shingles AS (
    SELECT doc_id, array_to_string(run[1:width], ' ') AS shingle
    FROM document_runs, (SELECT DISTINCT width FROM item_words)
)
SELECT doc_id, item_id, count(DISTINCT shingle) / size AS containment
FROM document_shingles JOIN item_shingles USING (shingle)
GROUP BY doc_id, item_id, size
HAVING 5 * count(DISTINCT shingle) >= 4 * size
