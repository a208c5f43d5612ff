SELECT entity, has_label, has_description, has_alias
FROM taxon_flags
WHERE has_label OR has_description OR has_alias
