SELECT s.property, q.property AS qualifier_property, s.statements,
       count(DISTINCT statement_id) AS qualified, qualified / s.statements AS share,
       count(DISTINCT s.subject) AS subjects, count(DISTINCT q.value) AS distinct_values
FROM (SELECT *, count(DISTINCT statement_id) OVER (PARTITION BY property) AS statements FROM entity_statements) s
JOIN statement_qualifiers q USING (statement_id)
WHERE q.value IS NOT NULL
GROUP BY s.property, q.property, s.statements
