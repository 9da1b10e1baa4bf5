SELECT *, (max_extracted_at >= checked_at - INTERVAL 168 HOUR) IS NOT TRUE AS fires
FROM (SELECT unnest(['2024-01-31 00:00:00Z', '2024-02-08 00:00:00Z']::TIMESTAMPTZ[]) AS checked_at,
             max(extracted_at) AS max_extracted_at
      FROM landed_opportunities)
