SELECT * FROM standing_contacts ANTI JOIN add_audit_columns USING (id)
UNION ALL
SELECT * FROM add_audit_columns
