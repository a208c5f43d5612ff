WITH staged AS (SELECT entity FROM staged_aliases UNION SELECT entity FROM staged_common_names)
SELECT s.entity, t.term_type,
       coalesce(string_agg(DISTINCT t.term_text, ', ' ORDER BY t.term_text), '') AS term_texts,
       (SELECT coalesce(string_agg(DISTINCT alias, ', ' ORDER BY alias), '')
        FROM staged_aliases WHERE entity = s.entity GROUP BY entity) AS aliases,
       (SELECT coalesce(string_agg(DISTINCT taxon_common_name, ', ' ORDER BY taxon_common_name), '')
        FROM staged_common_names WHERE entity = s.entity GROUP BY entity) AS tcns
FROM staged s
LEFT JOIN (SELECT * FROM entity_terms WHERE term_entity_type = 'item' AND term_language = 'en') t
    ON t.term_full_entity_id = s.entity
WHERE s.entity <> 'entity'
GROUP BY s.entity, t.term_type
