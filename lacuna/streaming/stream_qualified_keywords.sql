WITH plain AS (
    SELECT statement_id, subject AS entity, property || '=' || value AS keyword
    FROM entity_statements
    WHERE value_type IN ('item', 'string', 'external-id') AND value <> ''
)
SELECT DISTINCT statement_id, entity, keyword || '[' || property || '=' || value || ']' AS keyword
FROM plain JOIN statement_qualifiers USING (statement_id)
WHERE value <> ''
