SELECT term_row_id, term_search_key, lower(trim(term_text, ' ')) AS expected_key,
       CASE WHEN term_search_key <> '' THEN 'stale' ELSE 'missing' END AS problem
FROM entity_terms
WHERE expected_key <> '' AND term_search_key IS DISTINCT FROM expected_key
