WITH profiled(sf_object, names) AS (
    VALUES ('Account', ['annualrevenue', 'numberofemployees', 'numberoflocations__c', 'isdeleted',
                        'active__c', 'slaexpirationdate__c', 'systemmodstamp']),
           ('Contact', ['isdeleted', 'createddate', 'lastmodifieddate', 'systemmodstamp']),
           ('Opportunity', ['isdeleted', 'createddate', 'lastmodifieddate', 'systemmodstamp',
                            'amount', 'probability', 'closedate', 'isclosed', 'iswon'])
),
classified AS (
    SELECT sf_object, column_name, cell, count(*) AS size,
           CASE WHEN column_name IN ('annualrevenue', 'amount') THEN as_money(cell) IS NULL
                WHEN column_name = 'probability' THEN as_percent(cell) IS NULL
                WHEN column_name LIKE 'numberof%' THEN as_integer(cell) IS NULL
                WHEN column_name LIKE 'is%' OR column_name = 'active__c' THEN as_flag(cell) IS NULL
                WHEN column_name IN ('closedate', 'slaexpirationdate__c') THEN as_date(cell) IS NULL
                ELSE as_instant(cell) IS NULL END AS is_bad
    FROM landed_cells WHERE cell <> ''
    GROUP BY sf_object, column_name, cell
)
SELECT sf_object, column_name, coalesce(sum(size), 0)::BIGINT AS populated,
       coalesce(sum(size) FILTER (is_bad), 0)::BIGINT AS failed,
       failed / greatest(populated, 1) AS failure_ratio,
       first(cell ORDER BY size DESC, cell) FILTER (is_bad) AS top_bad_value
FROM (SELECT sf_object, unnest(names) AS column_name FROM profiled)
LEFT JOIN classified USING (sf_object, column_name)
GROUP BY sf_object, column_name
