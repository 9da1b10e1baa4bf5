CASE WHEN json_type($value) = 'DOUBLE'
     THEN regexp_replace($value::VARCHAR::DECIMAL(38, 12)::VARCHAR, '\.?0+$', '')
     ELSE $value ->> '$' END
