SELECT DISTINCT *
FROM (SELECT sf_object, unnest(field_list).name AS field_name FROM object_describes)
WHERE field_name <> 'attributes'
