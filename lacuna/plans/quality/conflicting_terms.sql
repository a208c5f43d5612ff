SELECT entity, language, term_type, count(DISTINCT text) AS n_texts, count(*) AS n_rows,
       arg_min(text, term_row_id) AS oldest_text, arg_max(text, term_row_id) AS newest_text
FROM item_terms
WHERE term_type IN ('label', 'description')
GROUP BY entity, language, term_type
HAVING n_texts >= 2
