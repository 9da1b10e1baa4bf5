-- Accounts load before refresh 1 and the other objects before refresh 2; refresh 3 finds nothing.
WITH due (sf_object, first_run, loaded_at) AS (
    VALUES ('Account', 1, TIMESTAMPTZ '2024-01-31 00:55:00Z'),
           ('Contact', 2, TIMESTAMPTZ '2024-01-31 01:01:00Z'),
           ('Opportunity', 2, TIMESTAMPTZ '2024-01-31 01:02:00Z')
),
runs AS (SELECT *, run_no >= first_run AS is_loaded FROM due, (SELECT unnest([1, 2, 3]) AS run_no)),
batch AS (
    SELECT sf_object, fields['id'] AS id, changed_at, as_flag(fields['isdeleted']) IS NOT TRUE AS is_live
    FROM offered_records WHERE is_due
),
landed AS (
    SELECT run_no, sf_object, id, changed_at, is_live, loaded_at AS extracted_at
    FROM batch JOIN runs USING (sf_object) WHERE is_loaded
),
raw AS (
    SELECT * FROM (SELECT run_no, sf_object, id, changed_at, is_live, extracted_at
                   FROM standing_rows JOIN runs USING (sf_object))
    ANTI JOIN landed USING (run_no, sf_object, id)
    UNION ALL SELECT * FROM landed
),
newest AS (
    SELECT DISTINCT ON (run_no, sf_object, id) * FROM raw WHERE is_live AND id IS NOT NULL
    ORDER BY changed_at DESC NULLS LAST
),
built AS (SELECT * FROM newest WHERE run_no = 1),
taken AS (
    SELECT * FROM newest AS n
    WHERE run_no = 2 AND (NOT EXISTS (SELECT * FROM raw WHERE run_no = 1) OR changed_at >= (
        SELECT coalesce(max(changed_at), '1900-01-01 00:00:00Z') FROM built WHERE sf_object = n.sf_object))
),
states AS (
    SELECT false AS is_merged, * FROM built
    UNION ALL SELECT true, * FROM built ANTI JOIN taken USING (sf_object, id)
    UNION ALL SELECT true, * FROM taken
),
marked AS (SELECT *, (SELECT max(extracted_at) FROM raw WHERE run_no = r.run_no) AS marker FROM runs AS r)
SELECT run_no, sf_object,
       if(marker IS DISTINCT FROM (lag(marker) OVER (PARTITION BY sf_object ORDER BY run_no)),
          'succeeded', 'skipped') AS outcome,
       marker,
       if(is_loaded,
          coalesce((SELECT max(changed_at) FROM batch WHERE sf_object = m.sf_object),
                   last_systemmodstamp, loaded_at),
          last_systemmodstamp) AS watermark,
       (SELECT count(*) FROM raw WHERE run_no = m.run_no AND sf_object = m.sf_object) AS raw_rows,
       (SELECT count(*) FROM states WHERE is_merged = (m.run_no > 1) AND sf_object = m.sf_object)
           AS current_rows,
       (SELECT count(*) FROM states
        WHERE is_merged = (m.run_no > 1) AND sf_object = m.sf_object AND extracted_at = loaded_at)
           AS fresh_rows
FROM marked AS m LEFT JOIN extract_watermarks USING (sf_object)
