SELECT id, extracted_at, as_flag(isclosed) AS isclosed, as_flag(iswon) AS iswon,
       as_flag(isdeleted) AS isdeleted
FROM landed_opportunities
