CASE WHEN $value NOT LIKE '0000%' AND regexp_full_match($value,
         '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-][01]\d:?[0-5]\d)?')
     THEN try_cast($value || if(regexp_matches($value[20:], '[Z+-]'), '', 'Z') AS TIMESTAMPTZ) END
