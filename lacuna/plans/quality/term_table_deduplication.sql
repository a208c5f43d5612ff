SELECT *, count(*) OVER same_term AS copies
FROM entity_terms
WHERE term_full_entity_id IS NOT NULL
WINDOW same_term AS (PARTITION BY term_full_entity_id, term_entity_type, term_language, term_type, term_text)
QUALIFY term_row_id = min(term_row_id) OVER same_term
UNION ALL
SELECT *, 1 FROM entity_terms WHERE term_full_entity_id IS NULL
