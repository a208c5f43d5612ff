WITH plain AS (
    SELECT statement_id, subject AS entity, property || '=' || value AS keyword
    FROM entity_statements
    WHERE value_type IN ('item', 'string', 'external-id') AND value <> ''
)
SELECT entity, list(keyword ORDER BY keyword) AS keywords, CAST(count(*) AS INTEGER) AS n_keywords
FROM (SELECT entity, keyword FROM plain
      UNION
      SELECT entity, keyword || '[' || property || '=' || value || ']'
      FROM plain JOIN statement_qualifiers USING (statement_id)
      WHERE value <> '')
GROUP BY entity
