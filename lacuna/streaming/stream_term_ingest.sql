SELECT DISTINCT term_full_entity_id AS entity, term_entity_type AS entity_type, term_language AS language,
       term_type, term_text
FROM entity_terms
WHERE term_full_entity_id || term_entity_type || term_language || term_type IS NOT NULL AND term_text <> ''
