CASE WHEN regexp_full_match($value, '-?\d+(\.\d+)?') THEN try_cast($value AS DECIMAL(18, 2)) END
