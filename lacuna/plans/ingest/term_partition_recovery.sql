SELECT nullif(term_language, '') AS term_language, count(*) AS term_rows,
       count(DISTINCT term_full_entity_id) AS entities
FROM entity_terms
GROUP BY 1
