CASE WHEN regexp_full_match($value, '\d{4}-\d\d?-\d\d?') AND $value NOT LIKE '0000%'
     THEN try_cast($value AS DATE) END
