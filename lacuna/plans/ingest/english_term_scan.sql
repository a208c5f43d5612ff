SELECT term_entity_id, term_type, term_text
FROM entity_terms
WHERE term_entity_type = 'item' AND term_language = 'en' AND term_type IN ('label', 'description', 'alias')
