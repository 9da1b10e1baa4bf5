WITH asked AS (
    SELECT job_name, last_raw_marker,
           unnest(['2024-01-01 00:00:00Z', '2024-01-16 00:00:00Z', '2024-01-31 00:00:00Z']
                  ::TIMESTAMPTZ[]) AS checked_at
    FROM transform_markers
)
SELECT *, (latest_raw_marker > coalesce(last_raw_marker, '-infinity')) IS TRUE AS should_run
FROM (SELECT job_name, checked_at,
             (SELECT max(extracted_at) FROM delivered_rows WHERE extracted_at < checked_at)
                 AS latest_raw_marker,
             last_raw_marker
      FROM asked)
