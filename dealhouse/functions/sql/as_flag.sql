CASE WHEN lower($value) IN ('true', 't', '1', 'yes', 'y') THEN true
     WHEN lower($value) IN ('false', 'f', '0', 'no', 'n') THEN false END
