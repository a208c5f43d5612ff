SELECT * FROM entity_terms
