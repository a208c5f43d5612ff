SELECT 'entity_terms' AS table_name, unnest(['missing_field', 'no_text', 'id_mismatch']) AS check_name,
       unnest([count(*) FILTER (term_full_entity_id || term_entity_type || term_language || term_type IS NULL),
               count(*) FILTER (coalesce(term_text, '') = ''),
               count(*) FILTER (term_entity_type = 'item' AND term_full_entity_id <> 'Q' || term_entity_id)])
           AS failed_rows,
       count(*) AS total_rows
FROM entity_terms
UNION ALL
SELECT 'entity_statements', unnest(['no_value', 'bad_item_id', 'untagged_name']),
       unnest([count(*) FILTER (coalesce(value, '') = ''),
               count(*) FILTER (value_type = 'item' AND value <> '' AND NOT regexp_full_match(value, 'Q[0-9]+')),
               count(*) FILTER (property = 'P1843' AND language IS NULL)]),
       count(*)
FROM entity_statements
UNION ALL
SELECT 'statement_qualifiers', unnest(['no_value', 'orphan']),
       unnest([count(*) FILTER (coalesce(value, '') = ''), count(*) FILTER (orphan)]),
       count(*)
FROM (SELECT value, statement_id NOT IN (SELECT statement_id FROM entity_statements) AS orphan
      FROM statement_qualifiers)
