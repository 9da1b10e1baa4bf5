CASE WHEN regexp_full_match($value, '-?\d+') THEN try_cast($value AS INTEGER) END
