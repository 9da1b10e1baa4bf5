WITH pulled AS (
    SELECT id, systemmodstamp, stagename, amount, extracted_at, 0 AS run FROM raw_upsert
    UNION ALL
    SELECT id, systemmodstamp, stagename, amount, TIMESTAMPTZ '2024-01-31 00:00:00Z', 1
    FROM scan_incremental
    UNION ALL
    SELECT id, systemmodstamp, stagename, amount, TIMESTAMPTZ '2024-01-31 00:05:00Z', 2
    FROM scan_incremental
    UNION ALL
    SELECT id, systemmodstamp, stagename, amount, TIMESTAMPTZ '2024-02-01 00:00:00Z', 3
    FROM offered_opportunities
    WHERE changed_at > (SELECT date_trunc('second', new_watermark - INTERVAL 10 MINUTE)
                        FROM extract_all_objects WHERE sf_object = 'Opportunity')
)
SELECT * EXCLUDE (run) FROM pulled QUALIFY id IS NULL OR run = max(run) OVER (PARTITION BY id)
