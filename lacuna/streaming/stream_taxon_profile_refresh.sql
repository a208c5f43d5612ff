WITH last_edits AS (
    SELECT * FROM term_edits
    QUALIFY row_number() OVER (PARTITION BY term_row_id ORDER BY edited_at DESC, edit_id DESC) = 1
),
final_terms AS (
    SELECT DISTINCT term_full_entity_id AS entity, term_type, term_text AS text
    FROM (
        SELECT * FROM entity_terms ANTI JOIN term_edits USING (term_row_id)
        UNION ALL BY NAME
        SELECT * FROM last_edits WHERE edit_kind <> 'delete'
    )
    WHERE term_entity_type = 'item' AND term_language = 'en' AND term_text <> ''
),
final_values AS (
    SELECT entity,
           (SELECT min(text) FROM final_terms WHERE entity = t.entity AND term_type = 'description') AS description,
           ARRAY(SELECT text FROM final_terms WHERE entity = t.entity AND term_type = 'label' ORDER BY text) AS labels,
           ARRAY(SELECT text FROM final_terms WHERE entity = t.entity AND term_type = 'alias' ORDER BY text) AS aliases,
           common_names
    FROM taxon_values t
)
SELECT entity,
       CASE WHEN len(b.aliases || b.common_names) = 0 THEN 'entered'
            WHEN len(f.aliases || f.common_names) = 0 THEN 'left'
            WHEN b.description IS NOT DISTINCT FROM f.description AND b.labels = f.labels AND b.aliases = f.aliases
                THEN 'same'
            ELSE 'changed'
       END AS status,
       f.description, f.labels, f.aliases, f.common_names
FROM taxon_values b JOIN final_values f USING (entity)
WHERE len(b.aliases || f.aliases || f.common_names) > 0
