SELECT s.subject AS entity, min(l.text) AS label, count(DISTINCT statement_id) AS matches
FROM entity_statements s
JOIN statement_qualifiers q USING (statement_id)
LEFT JOIN english_label l ON l.entity = s.subject
WHERE s.property = 'P31' AND s.value = 'Q55983715' AND q.property = 'P642' AND q.value = 'Q7'
GROUP BY s.subject
