SELECT language, count(DISTINCT entity) FILTER (term_type = 'label') AS with_label,
       count(DISTINCT entity) FILTER (term_type = 'description') AS with_description,
       count(DISTINCT entity) FILTER (term_type = 'alias') AS with_alias
FROM item_terms
WHERE term_type IN ('label', 'description', 'alias')
GROUP BY language
