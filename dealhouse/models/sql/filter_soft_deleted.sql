SELECT * FROM stage_contacts WHERE is_deleted IS NOT TRUE
