SELECT entity, language,
       min(text) FILTER (term_type = 'label') AS label,
       min(text) FILTER (term_type = 'description') AS description,
       coalesce(list(DISTINCT text ORDER BY text) FILTER (term_type = 'alias'), []) AS aliases
FROM item_terms
WHERE term_type IN ('label', 'description', 'alias')
GROUP BY entity, language
